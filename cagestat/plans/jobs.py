"""Entry points: each job reads the tables of one folder and returns its result.

Every function takes ``(spark, tables_dir)`` where ``tables_dir`` holds the
landed tables as ``<name>.parquet``.  The functions only wire table scans to
the operators; the work lives in ``cagestat.operators``, ``cagestat.plans``
and ``cagestat.streaming``.
"""

from __future__ import annotations

import functools
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cagestat.functions.text import fold_latin
from cagestat.operators import bouts
from cagestat.operators import events as ev
from cagestat.operators import features as feat
from cagestat.operators import fight_links as fl
from cagestat.operators import fighters as fx
from cagestat.operators import arbitrage, inplay, judging, landed_pages
from cagestat.operators import linkage as lk
from cagestat.operators import odds as od
from cagestat.operators import prefight as pf
from cagestat.operators import results as res
from cagestat.operators import rounds as rd
from cagestat.operators import scorecards as sc
from cagestat.operators import upsert
from cagestat.operators import validate as va
from cagestat.plans import documents
from cagestat.plans import styles as st
from cagestat.session import log_dir, log_records, materialize, run_dir
from cagestat.sources import pages as pg
from cagestat.sources import tables
from cagestat.sources.tables import Tables, filled_values
from cagestat.streaming import feeds


# --- round statistics ------------------------------------------------------

def career_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum every round statistic per fighter over all valid rounds, and count them."""
    t = Tables(spark, tables_dir)
    return rd.career_totals(t.round_results, t.rounds)


def derive_round_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid round row: significant-strike totals by target and the time bases."""
    t = Tables(spark, tables_dir)
    return rd.derive_round_columns(t.round_results, t.rounds)


def totals_by_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The career sums split by round number (rows without a round number drop)."""
    t = Tables(spark, tables_dir)
    return rd.totals_by_round(t.round_results, t.rounds)


def per_minute_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fourteen per-minute rates per fighter from career sums."""
    t = Tables(spark, tables_dir)
    return rd.per_minute_rates(t.round_results, t.rounds)


def fight_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty-three career ratios per fighter (ratios of sums, NULL on a zero denominator)."""
    t = Tables(spark, tables_dir)
    return rd.fight_ratios(t.round_results, t.rounds)


def pace_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late-versus-early ratios of control rate and significant-strike rate."""
    t = Tables(spark, tables_dir)
    return rd.pace_metrics(t.round_results, t.rounds, t.fights)


def attach_round_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct round statistics row with its fight, round number, length and schedule."""
    t = Tables(spark, tables_dir)
    return rd.attach_round_context(t.round_results, t.rounds, t.fights)


def mirror_opponent_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give each round row its opponent's statistics as the ``*_taken``/``*_seen`` columns."""
    return rd.mirror_opponent_stats(Tables(spark, tables_dir).round_results)


# --- fight results ---------------------------------------------------------

def fights_by_fighter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per fighter per fight: corner 1 and corner 2 with the opponent."""
    return res.fights_by_fighter(Tables(spark, tables_dir).fights)


def classify_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fighter's fight labelled win/loss/draw with its method class."""
    return res.classify_results(Tables(spark, tables_dir).fights)


def result_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-filled counts of each fighter's kept fights by result and method class."""
    return res.result_counts(Tables(spark, tables_dir).fights)


def finish_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted fights and the win and loss rates by method, plus finish rates."""
    return res.finish_rates(Tables(spark, tables_dir).fights)


def most_active_fighters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``n`` fighters with the most counted fights (ties: smaller id first)."""
    return res.most_active_fighters(Tables(spark, tables_dir).fights)


def event_card_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event: fights, decisions, stoppages, submissions, excluded, title and five-round fights."""
    t = Tables(spark, tables_dir)
    return res.event_card_summary(t.fight_events, t.fights)


# --- features --------------------------------------------------------------

def fighter_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finish rates, per-minute rates and ratios of experienced fighters."""
    t = Tables(spark, tables_dir)
    return feat.fighter_features(t.round_results, t.rounds, t.fights)


def select_model_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fourteen clustering features with missing or infinite values set to zero."""
    return feat.select_model_features(fighter_features(spark, tables_dir))


def feature_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every pair of feature columns, before any fill."""
    return feat.feature_correlations(fighter_features(spark, tables_dir))


# --- fighters --------------------------------------------------------------

def normalize_fighter_bios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type the fighter page text: measures, stance, birth date, record and rates."""
    return fx.normalize_fighter_bios(Tables(spark, tables_dir).fighters)


def fighter_record_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page record (wins, losses, draws) against the counts from the fight table."""
    t = Tables(spark, tables_dir)
    return res.fighter_record_reconcile(fx.normalize_fighter_bios(t.fighters), t.fights)


def refresh_fighter_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type the fighter pages and merge them into the profile table twice.

    The second merge of the same scrape must leave the table unchanged.
    """
    t = Tables(spark, tables_dir)
    table = run_dir(spark, "fighter_profiles")
    typed = fx.normalize_fighter_bios(t.fighters).select(*fx.PROFILE_COLUMNS)
    newest = fx.latest_profiles(typed)
    upsert.merge_by_key(spark, table, newest, ["fighter_id"], newer=F.col("fetched_at"))
    return upsert.merge_by_key(spark, table, newest, ["fighter_id"], newer=F.col("fetched_at"))


def upsert_fights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the scraped fights into an empty fight table, then merge them again."""
    t = Tables(spark, tables_dir)
    table = run_dir(spark, "fights")
    cols = ["fight_id", "event_id", "weightclass", "method", "fighter_1_id", "fighter_2_id",
            "winner_id", "rds_sched", "rd_ended", "end_time"]
    scraped = t.fights.select(*cols)
    upsert.merge_by_key(spark, table, scraped, ["fight_id"])
    return upsert.merge_by_key(spark, table, scraped, ["fight_id"])


# --- events, dates and names ------------------------------------------------

def filter_events_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events dated on or before ``cutoff`` or on or after ``recent_from``; undated ones drop."""
    return ev.filter_events_by_date(Tables(spark, tables_dir).fight_events)


def latest_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event held on the latest event day on or before ``as_of`` (today by default)."""
    return ev.latest_events(Tables(spark, tables_dir).fight_events)


def latest_decision_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scorecard event listed first on the scorecard site (its listing is newest first)."""
    return ev.latest_decision_events(Tables(spark, tables_dir).decision_events)


def enrich_event_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates and elevation of each event from its location's first geocoder candidate."""
    t = Tables(spark, tables_dir)
    return ev.enrich_event_locations(t.fight_events, t.places)


def derive_entity_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids from event URLs and fight ids from fight URLs."""
    t = Tables(spark, tables_dir)
    return ev.derive_entity_keys(t.fight_events, t.fights)


def normalize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All source date texts as dates, with ISO and dd/mm/yyyy renderings."""
    t = Tables(spark, tables_dir)
    return ev.normalize_dates(t.decision_events, t.american_odds, t.fighters)


def fold_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct fighter and judge name with its ASCII transliteration."""
    t = Tables(spark, tables_dir)
    return ev.fold_names(t.fighters, t.judge_cards)


# --- scorecards --------------------------------------------------------------

def filter_valid_scorecards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid judge cards: fights with 3+ tables, first three tables, named judges, integer scores."""
    return sc.filter_valid_scorecards(Tables(spark, tables_dir).judge_cards)


def distinct_decision_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct decision page links of each scorecard event."""
    return sc.distinct_decision_links(Tables(spark, tables_dir).judge_cards)


def decision_type_from_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unanimous, split or majority decision, or draw, from three valid judges' totals."""
    return sc.decision_type_from_cards(filter_valid_scorecards(spark, tables_dir))


def judge_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each judge's round pick agrees with the majority of the three judges."""
    return sc.judge_agreement(filter_valid_scorecards(spark, tables_dir))


def judge_consistency_by_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scorecard event, how often the three judges agree on every round."""
    t = Tables(spark, tables_dir)
    return sc.judge_consistency_by_event(t.decision_events, filter_valid_scorecards(spark, tables_dir))


def validate_judge_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules broken by each judge table; valid and broken tables are written apart."""
    cards = Tables(spark, tables_dir).judge_cards
    out = run_dir(spark, "judge_cards")
    rules = materialize(sc.validate_judge_cards(cards))
    clean, broken = sc.quarantine_judge_cards(cards, rules)
    clean.write.parquet(f"{out}/clean")
    broken.write.parquet(f"{out}/quarantine")
    return rules


# --- round checks and broadcast card -----------------------------------------

def validate_round_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules broken by each round row; clean rows and quarantined rows are written apart."""
    t = Tables(spark, tables_dir)
    out = run_dir(spark, "round_results")
    flagged = materialize(va.round_rule_flags(t.round_results, t.rounds))
    clean, broken = va.quarantine(flagged)
    clean.write.parquet(f"{out}/clean")
    broken.write.parquet(f"{out}/quarantine")
    return va.violations(flagged)


def type_bout_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phase, method, round, clock and elapsed fight seconds of every status poll."""
    return bouts.type_bout_status(Tables(spark, tables_dir).bout_status)


# --- linkage -----------------------------------------------------------------

def match_decision_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each UFC scorecard event with the stats event within a day whose location scores best."""
    t = Tables(spark, tables_dir)
    return lk.match_decision_events(t.decision_events, t.fight_events)


def backfill_scorecard_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match recent stats events to scorecard events and rewrite the scorecard documents."""
    t = Tables(spark, tables_dir)
    matched = materialize(lk.backfill_scorecard_event_ids(t.decision_events, t.fight_events))
    docs = documents.nest_scorecard_documents(
        sc.filter_valid_scorecards(t.judge_cards), t.decision_events, matched)
    docs.write.mode("overwrite").json(run_dir(spark, "scorecard_documents"))
    return matched


def match_scorecard_fights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each decision page's stats-site fight, by matched event and both fighters' names."""
    t = Tables(spark, tables_dir)
    return fl.match_scorecard_fights(t.judge_cards, lk.match_decision_events(t.decision_events, t.fight_events), t.fights, t.fighters)


def match_feed_bouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each odds feed bout's stats-site fight, by day and both fighters' names."""
    t = Tables(spark, tables_dir)
    return fl.match_feed_bouts(t.odds_snapshots, t.fights, t.fight_events, t.fighters)


def unify_fight_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fight with its result, its judges' decision and its closing odds.

    Each source is matched in a job of its own, which keeps the plans small.
    """
    t = Tables(spark, tables_dir)
    sources = [materialize(job(spark, tables_dir)) for job in (
        match_scorecard_fights, decision_type_from_cards, match_feed_bouts, closing_consensus_probability)]
    return fl.unify_fight_sources(t.fights, t.fight_events, *sources)


def match_fighter_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Historical odds rows of every fight corner: one row per matching (fight, fighter, row)."""
    t = Tables(spark, tables_dir)
    return lk.match_fighter_odds(t.fights, t.fight_events, t.fighters, t.american_odds)


def prefight_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Career averages before each fight, also written as the headered CSV that the pre-fight lookups read."""
    t = Tables(spark, tables_dir)
    averages = materialize(pf.prefight_averages(t.fights, t.fight_events, t.rounds, t.round_results))
    averages.write.option("header", True).csv(run_dir(spark, "prefight_averages"))
    return averages


# --- historical odds ------------------------------------------------------------

def convert_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per odds row and book column: the raw cell and its decimal odds."""
    return od.convert_odds(Tables(spark, tables_dir).american_odds)


def _book_prices(t: Tables) -> DataFrame:
    return od.resolve_book_prices(t.fights, t.fight_events, t.fighters, t.american_odds)


def resolve_book_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One decimal price per fight corner and book: the valid cell of the latest matching odds row."""
    return _book_prices(Tables(spark, tables_dir))


def bookmaker_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each bookmaker's historical prices foretold the winners."""
    t = Tables(spark, tables_dir)
    return od.bookmaker_accuracy(t.fights, _book_prices(t))


def split_priced_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced and rejected events; one reject line per rejected event goes to the reject log."""
    t = Tables(spark, tables_dir)
    split = materialize(od.split_priced_events(t.fight_events, t.fights, _book_prices(t)))
    log_records(od.reject_lines(t.fight_events, split), log_dir(spark, "rejects"), "text")
    return split


def union_fight_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per priced fight, every book quoting either corner, plus a no-vig mean book."""
    t = Tables(spark, tables_dir)
    return od.union_fight_books(t.fights, _book_prices(t))


# --- polled odds feed --------------------------------------------------------------

def pull_odds_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bouts referenced by each event; one record per event is appended to the reference log."""
    t = Tables(spark, tables_dir)
    refs = materialize(od.pull_odds_references(t.fight_events, t.odds_snapshots))
    log_records(od.reference_records(refs), log_dir(spark, "odds_references"))
    return refs


def _closing(t: Tables) -> DataFrame:
    return od.pull_closing_odds(od.pull_odds_references(t.fight_events, t.odds_snapshots),
                                t.odds_snapshots)


def pull_closing_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closing lines per referenced bout; one record per event is appended to the closing log."""
    t = Tables(spark, tables_dir)
    closing = materialize(_closing(t))
    log_records(od.closing_records(closing), log_dir(spark, "closing_odds"))
    return closing


def book_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Margin of each book's closing winner market per bout: 1/p1 + 1/p2 - 1."""
    return od.book_margins(_closing(Tables(spark, tables_dir)))


def closing_consensus_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Margin-free closing win probability of each name, averaged over two-way books."""
    return od.closing_consensus_probability(_closing(Tables(spark, tables_dir)))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate deciles and quartiles of valid prices per book and market."""
    return od.approx_price_quantiles(Tables(spark, tables_dir).odds_snapshots)


def approx_distinct_bouts_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and approximate distinct bouts per book and UTC day (HyperLogLog++ sketches)."""
    return od.approx_distinct_bouts_per_day(Tables(spark, tables_dir).odds_snapshots)


def late_arrivals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per book: rows, rows arriving more than ``late_after_s`` after their poll, worst delay."""
    return od.late_arrivals_report(Tables(spark, tables_dir).odds_snapshots)


# --- fighter styles ------------------------------------------------------------------

_FITTED: dict[tuple, tuple] = {}


def _fingerprint(spark: SparkSession, tables_dir: str, names: list[str]) -> tuple:
    """Sizes and modification times of the input tables, to key a fitted model."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(f"{tables_dir.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        summary = fs.getContentSummary(path)
        out.append((name, summary.getLength(), summary.getFileCount(),
                    fs.getFileStatus(path).getModificationTime()))
    return tuple(out)


def _fitted(spark: SparkSession, tables_dir: str):
    """The style model of these tables: fitted once per session and input, then reused.

    Returns (model, projected fighters, model features, model folder).
    """
    key = (spark.sparkContext.applicationId, tables_dir,
           _fingerprint(spark, tables_dir, ["round_results", "rounds", "fights"]))
    if key not in _FITTED:
        smf = materialize(select_model_features(spark, tables_dir))
        model, projected = st.fit_style_model(smf)
        path = run_dir(spark, "style_model")
        st.save_model(spark, model, path)
        _FITTED[key] = (model, projected, smf, path)
    return _FITTED[key]


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centre each column on its mean and divide by its deviation."""
    smf = select_model_features(spark, tables_dir)
    means, scales = st.fit_scaler(smf)
    return st.standardize(smf, means, scales)


def pca_explained_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of variance explained by each principal component, and the running total."""
    model = _fitted(spark, tables_dir)[0]
    return spark.createDataFrame(st.explained_variance(model.eigenvalues),
                                 "component int, explained_ratio double, cumulative_ratio double")


def pca_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates of each experienced fighter on the first ten principal components."""
    return _fitted(spark, tables_dir)[1]


def assign_styles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The style cluster of each experienced fighter (k-means, k = 10, seed 13); the model is saved."""
    model, projected, _, _ = _fitted(spark, tables_dir)
    return st.assign(projected, model.centroids)


def style_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Soft membership: ``s_c = 1 - d_c / max(d)``, ``share_c = s_c / sum(s)``."""
    model, projected, _, _ = _fitted(spark, tables_dir)
    return st.membership(projected, model.centroids)


def cluster_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cluster and feature: mean of finite values, and the cluster's size."""
    return st.cluster_profiles(fighter_features(spark, tables_dir), assign_styles(spark, tables_dir))


def cluster_distributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of each clustering feature within each style cluster."""
    smf = _fitted(spark, tables_dir)[2]
    return st.cluster_distributions(smf, assign_styles(spark, tables_dir))


def one_vs_rest_distributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box statistics of each cluster ('IN') against all other clustered fighters ('REST')."""
    smf = _fitted(spark, tables_dir)[2]
    return st.one_vs_rest_distributions(smf, assign_styles(spark, tables_dir))


def membership_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, sample deviation, min, quartiles and max of each style's share."""
    return st.membership_summary(style_membership(spark, tables_dir))


def membership_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-width histogram of the top share, all bins listed."""
    return st.membership_histogram(style_membership(spark, tables_dir))


def cluster_exemplars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``top`` fighters nearest each centroid, drawn from all projected fighters."""
    model, projected, _, _ = _fitted(spark, tables_dir)
    return st.cluster_exemplars(projected, model.centroids, Tables(spark, tables_dir).fighters)


def membership_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Membership report; also written as a headered CSV sorted by last name.

    The sort range-partitions the rows, so the part files in name order hold
    the report in order without funnelling it through one task.
    """
    report = st.membership_report(style_membership(spark, tables_dir),
                                  Tables(spark, tables_dir).fighters)
    (report.orderBy(F.col("last_name").asc_nulls_last(), "fighter_id")
     .write.option("header", True).csv(run_dir(spark, "membership_report")))
    return report


def label_matchups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winner and loser styles of decided fights between two clustered fighters."""
    return st.label_matchups(Tables(spark, tables_dir).fights, assign_styles(spark, tables_dir))


def style_matchup_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wins, meetings and win share for each ordered pair of clusters."""
    return st.style_matchup_matrix(label_matchups(spark, tables_dir))


def variance_inflation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """VIF of each feature regressed on the others with an intercept (least squares)."""
    smf = select_model_features(spark, tables_dir)
    return spark.createDataFrame(st.variance_inflation(smf), "feature string, vif double")


def kmeans_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inertia and silhouette (squared Euclidean, MLlib's evaluator) for each k."""
    std = standardize_features(spark, tables_dir)
    return spark.createDataFrame(st.kmeans_sweep(std), "k int, inertia double, silhouette double")


def score_new_fighters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload the saved style model and score every fighter without refitting."""
    path = _fitted(spark, tables_dir)[3]
    model = st.load_model(spark, path)
    return st.score(model, select_model_features(spark, tables_dir)).select(
        "fighter_id", "top_cluster", "top_share")


def fighter_style_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole style pipeline: features, scaler, projection, k-means and shares."""
    model, projected, _, _ = _fitted(spark, tables_dir)
    shares = st.membership(projected, model.centroids)
    return st.assign(projected, model.centroids).join(shares, "fighter_id")


# --- streams -----------------------------------------------------------------------------

# These jobs read what has landed since their last run and stop.  ``work_dir`` is the lasting shared folder
# of their output and progress: name the same one to resume.  Without it, a run starts anew.

def _odds_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.read_stream(spark, tables_dir, "odds_snapshots", feeds.ODDS_SCHEMA)


def capture_live_odds(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the odds feed into a durable log and return the log."""
    out = work_dir or run_dir(spark, "odds_log")
    feeds.capture_live_odds(_odds_stream(spark, tables_dir), f"{out}/log", f"{out}/checkpoint")
    return spark.read.schema(feeds.ODDS_SCHEMA).parquet(f"{out}/log")


def dedup_odds_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the odds feed into a de-duplicated table and return it."""
    out = work_dir or run_dir(spark, "odds_dedup")
    feeds.dedup_odds_stream(_odds_stream(spark, tables_dir), f"{out}/table", f"{out}/checkpoint")
    return feeds.dedup_table(spark, f"{out}/table")


def odds_line_movement(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Opening and latest price per bout, book, market and outcome from the batch log."""
    out = work_dir or run_dir(spark, "odds_lines")
    feeds.line_movement_batches(_odds_stream(spark, tables_dir), f"{out}/batches", f"{out}/checkpoint")
    return feeds.line_movement_table(spark, f"{out}/batches")


def odds_volume_by_minute(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Rows, distinct bouts and valid prices per book and one-minute window."""
    out = work_dir or run_dir(spark, "odds_volume")
    feeds.volume_batches(_odds_stream(spark, tables_dir), f"{out}/batches", f"{out}/checkpoint")
    return feeds.volume_table(spark, f"{out}/batches")


def track_live_bouts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Current state per bout from the update log (the newest poll, clock carried forward)."""
    out = work_dir or run_dir(spark, "bout_state")
    stream = feeds.read_stream(spark, tables_dir, "bout_status", feeds.BOUT_STATUS_SCHEMA)
    feeds.bout_state_batches(stream, f"{out}/batches", f"{out}/checkpoint")
    return feeds.bout_state_table(spark, f"{out}/batches")


def find_arbitrage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moments before a bout at which the best prices of both fighters give a sure profit."""
    return arbitrage.find_arbitrage(Tables(spark, tables_dir).odds_snapshots)


def judge_scoring_criteria(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each judge's rounds go to the fighter with more knockdowns, strikes, takedowns or control."""
    t = Tables(spark, tables_dir)
    return judging.judge_scoring_criteria(sc.filter_valid_scorecards(t.judge_cards), match_scorecard_fights(spark, tables_dir),
                                          t.fights, t.round_results)


def inplay_prices_by_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each bookmaker's winner prices moved from before the fight through every round."""
    t = Tables(spark, tables_dir)
    return inplay.inplay_prices_by_round(t.odds_snapshots, t.bout_status)


# --- documents and ingestion jobs ------------------------------------------------------

def assemble_fight_corners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per fight corner: biography, result, fight totals and per-round statistics."""
    t = Tables(spark, tables_dir)
    return documents.corner_records(t.fight_events, t.fights, t.rounds, t.round_results, t.fighters)


def nest_event_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One document per stats event: coordinates, then fights with both corners and their rounds."""
    t = Tables(spark, tables_dir)
    return documents.nest_event_documents(t.fight_events, t.fights, t.rounds, t.round_results,
                                          t.fighters, t.places, card_order=t.card_order)


def ingest_event_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build every event document and write one JSON folder per event."""
    docs = nest_event_documents(spark, tables_dir)
    path = run_dir(spark, "event_documents")
    documents.write_event_documents(docs, path)
    return spark.read.schema(docs.schema).json(path)


def refresh_event_documents(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Bring a lasting folder of event documents up to date, writing only new and changed events."""
    path = work_dir or run_dir(spark, "event_documents")
    return documents.refresh_event_documents(nest_event_documents(spark, tables_dir), path)


def nest_scorecard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event -> fights -> ``JudgeN`` -> rounds and total, one document per scorecard event."""
    t = Tables(spark, tables_dir)
    matched = lk.match_decision_events(t.decision_events, t.fight_events)
    return documents.nest_scorecard_documents(sc.filter_valid_scorecards(t.judge_cards),
                                              t.decision_events, matched)


def ingest_scorecards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate cards, fold names, match events and write one scorecard document per event."""
    t = Tables(spark, tables_dir)
    valid = sc.filter_valid_scorecards(t.judge_cards).withColumns({
        "judge_name": fold_latin(F.col("judge_name")), "fighter1": fold_latin(F.col("fighter1")),
        "fighter2": fold_latin(F.col("fighter2"))})
    matched = lk.match_decision_events(t.decision_events, t.fight_events)
    docs = documents.nest_scorecard_documents(valid, t.decision_events, matched)
    path = run_dir(spark, "scorecard_documents")
    docs.write.mode("overwrite").json(path)
    return spark.read.schema(docs.schema).json(path)


def nest_odds_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event -> fights -> bookmakers -> winner market -> outcomes, from resolved closing prices."""
    t = Tables(spark, tables_dir)
    return documents.nest_odds_documents(t.fight_events, t.fights, t.fighters, _book_prices(t))


def attach_historical_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match, price and nest historical odds per event; log events without usable odds."""
    t = Tables(spark, tables_dir)
    prices = materialize(_book_prices(t))
    docs = documents.nest_odds_documents(t.fight_events, t.fights, t.fighters, prices)
    path = run_dir(spark, "odds_documents")
    documents.write_event_documents(docs, f"{path}/documents")
    split = od.split_priced_events(t.fight_events, t.fights, prices)
    log_records(od.reject_lines(t.fight_events, split), log_dir(spark, "rejects"), "text")
    return spark.read.schema(docs.schema).json(f"{path}/documents")


# --- landed pages --------------------------------------------------------------------

def scan_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed pages that were answered with status 200, tagged by kind."""
    return pg.scan_pages(Tables(spark, tables_dir).pages).select("url", "kind", "html")


def ingest_landed_pages(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Turn newly landed stats-site pages into tables, set broken ones aside and return the round statistics."""
    return landed_pages.ingest_landed_pages(Tables(spark, tables_dir).site_pages, work_dir or run_dir(spark, "landed_tables"))


def scan_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and filled values of every column the style analytics read."""
    reports = [filled_values(name, table) for name, table in tables.scan_tables(spark, tables_dir).items()]
    return functools.reduce(DataFrame.union, reports)
