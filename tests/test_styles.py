import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Row

from cagestat.operators import features as feat
from cagestat.plans import jobs
from cagestat.plans import styles as st
from conftest import duck

MF = feat.MODEL_FEATURES


@pytest.fixture(scope="module")
def sf01():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="module")
def model_matrix(sf01):
    df = duck(feat.SELECT_MODEL_FEATURES_SQL, sf01).sort_values("fighter_id").reset_index(drop=True)
    return df


def test_standardize_laws(spark, sf01):
    std = jobs.standardize_features(spark, sf01).toPandas()
    for c in MF:
        assert abs(std[c].mean()) < 1e-9
        sd = std[c].std(ddof=0)
        assert abs(sd - 1) < 1e-9 or (std[c] == 0).all()


def test_pca_matches_numpy(spark, sf01, model_matrix):
    x = model_matrix[MF].to_numpy()
    sd = x.std(axis=0)
    z = (x - x.mean(axis=0)) / np.where(sd == 0, 1, sd)
    vals, vecs = np.linalg.eigh(np.cov(z, rowvar=False, ddof=0))
    order = np.argsort(vals)[::-1]
    ratios = vals[order] / vals.sum()
    got = jobs.pca_explained_variance(spark, sf01).toPandas().sort_values("component")
    assert np.allclose(got["explained_ratio"], ratios, atol=1e-9)
    assert abs(got["cumulative_ratio"].iloc[-1] - 1) < 1e-9
    assert (np.diff(got["explained_ratio"]) <= 1e-12).all()
    proj = jobs.pca_project(spark, sf01).toPandas().sort_values("fighter_id").reset_index(drop=True)
    for k in range(10):
        v = vecs[:, order[k]]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        assert np.allclose(proj[f"pc{k + 1}"], z @ v, atol=1e-7)


def test_assign_styles_is_a_kmeans_fixed_point(spark, sf01):
    proj = jobs.pca_project(spark, sf01).toPandas().set_index("fighter_id")
    cl = jobs.assign_styles(spark, sf01).toPandas().set_index("fighter_id")["cluster"]
    pts = proj.loc[cl.index, [f"pc{k + 1}" for k in range(10)]].to_numpy()
    labels = cl.to_numpy()
    assert sorted(set(labels)) == list(range(10))
    cents = np.array([pts[labels == c].mean(axis=0) for c in range(10)])
    assert (np.diff(cents[:, 0]) >= 0).all()
    d = ((pts[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2)
    assert (np.argmin(d, axis=1) == labels).all()
    again = jobs.assign_styles(spark, sf01).toPandas().set_index("fighter_id")["cluster"]
    assert (again.loc[cl.index] == cl).all()


def test_membership_laws_and_example(spark, sf01):
    m = jobs.style_membership(spark, sf01).toPandas()
    shares = m[[f"share_{i}" for i in range(10)]].to_numpy()
    assert np.allclose(shares.sum(axis=1), 1)
    assert (shares >= -1e-12).all() and (shares <= 1 + 1e-12).all()
    assert (m["top_cluster"] == np.argmax(shares, axis=1)).all()
    pts = spark.createDataFrame([Row(fighter_id="x", pc1=0.0)])
    ex = st.membership(pts, [[1.0], [2.0], [4.0]]).first()
    assert [round(ex.share_0, 12), round(ex.share_1, 12), round(ex.share_2, 12)] == [0.6, 0.4, 0.0]
    assert ex.top_cluster == 0


def test_saved_model_scores_like_fitting_run(spark, sf01):
    fit = jobs.style_membership(spark, sf01).toPandas().set_index("fighter_id")
    scored = jobs.score_new_fighters(spark, sf01).toPandas().set_index("fighter_id")
    assert (scored.loc[fit.index, "top_cluster"] == fit["top_cluster"]).all()
    assert np.allclose(scored.loc[fit.index, "top_share"], fit["top_share"])


def test_box_statistics_match_numpy(spark, sf01, model_matrix):
    cl = jobs.assign_styles(spark, sf01).toPandas()
    data = model_matrix.merge(cl, on="fighter_id")
    got = jobs.cluster_distributions(spark, sf01).toPandas()
    for r in got.itertuples():
        v = data.loc[data.cluster == r.cluster, r.feature].to_numpy()
        q1, med, q3 = np.percentile(v, [25, 50, 75])
        assert np.allclose([r.q1, r.median, r.q3], [q1, med, q3])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert math.isclose(r.whisker_low, v[v >= lo].min()) and math.isclose(r.whisker_high, v[v <= hi].max())
        assert r.n == len(v)
    ovr = jobs.one_vs_rest_distributions(spark, sf01).toPandas()
    rest = ovr[(ovr.side == "REST") & (ovr.cluster == 0) & (ovr.feature == MF[0])].iloc[0]
    v = data.loc[data.cluster != 0, MF[0]].to_numpy()
    assert np.allclose([rest["q1"], rest["median"], rest["q3"]], np.percentile(v, [25, 50, 75]))


def test_membership_summary_and_histogram(spark, sf01):
    m = jobs.style_membership(spark, sf01).toPandas()
    summ = jobs.membership_summary(spark, sf01).toPandas().set_index("cluster")
    for c in range(10):
        v = m[f"share_{c}"].dropna().to_numpy()
        row = summ.loc[c]
        assert row.n == len(v)
        assert np.allclose([row["mean"], row["std"], row["min"], row["max"]],
                           [v.mean(), v.std(ddof=1), v.min(), v.max()])
        assert np.allclose([row.p25, row.p50, row.p75], np.percentile(v, [25, 50, 75]))
    h = jobs.membership_histogram(spark, sf01).toPandas().sort_values("bin")
    x = m["top_share"].to_numpy()
    counts, edges = np.histogram(x, bins=25)
    assert list(h["count"]) == list(counts)
    assert np.allclose(h["lower"], edges[:-1])


def test_matchup_matrix_example(spark):
    rows = [Row(fight_id=str(i), winner_id="w", loser_id="l", winner_cluster=a, loser_cluster=b, method="m")
            for i, (a, b) in enumerate([(0, 1), (0, 1), (0, 1), (1, 0), (2, 2)])]
    got = {(r.cluster_a, r.cluster_b): (r.wins, r.meetings, r.win_share)
           for r in st.style_matchup_matrix(spark.createDataFrame(rows)).collect()}
    assert got == {(0, 1): (3, 4, 0.75), (1, 0): (1, 4, 0.25), (2, 2): (1, 2, 0.5)}


def test_variance_inflation_matches_numpy(spark, sf01, model_matrix):
    got = dict((r.feature, r.vif) for r in jobs.variance_inflation(spark, sf01).collect())
    x = model_matrix[MF].to_numpy()
    for j, name in enumerate(MF):
        y = x[:, j]
        a = np.column_stack([np.ones(len(x)), np.delete(x, j, axis=1)])
        beta, *_ = np.linalg.lstsq(a, y, rcond=None)
        r2 = 1 - ((y - a @ beta) ** 2).sum() / ((y - y.mean()) ** 2).sum()
        expected = math.inf if r2 >= 1 - 1e-12 else 1 / (1 - r2)
        assert math.isclose(got[name], expected, rel_tol=1e-6) or (math.isinf(got[name]) and math.isinf(expected))


def test_feature_correlations_match_pandas(spark, sf01):
    ff = duck(feat.FIGHTER_FEATURES_SQL, sf01)[feat.FEATURE_COLUMNS].astype(float)
    ff = ff.replace([np.inf, -np.inf], np.nan)
    got = jobs.feature_correlations(spark, sf01).toPandas()
    assert len(got) == 52 * 51 // 2
    for r in got.sample(200, random_state=1).itertuples():
        pair = ff[[r.feature_a, r.feature_b]].dropna()
        assert r.n == len(pair)
        if len(pair) >= 2 and pair[r.feature_a].std() > 0 and pair[r.feature_b].std() > 0:
            assert math.isclose(r.r, pair[r.feature_a].corr(pair[r.feature_b]), abs_tol=1e-9)


def test_kmeans_sweep_ranges(spark, sf01):
    rows = jobs.kmeans_sweep(spark, sf01).collect()
    assert [r.k for r in rows] == list(range(2, 30))
    assert all(r.inertia >= 0 and -1 <= r.silhouette <= 1 for r in rows)


def test_cluster_profiles_match_pandas(spark, sf01):
    feats = duck(feat.FIGHTER_FEATURES_SQL, sf01)
    cl = jobs.assign_styles(spark, sf01).toPandas()
    data = feats.merge(cl, on="fighter_id")
    got = jobs.cluster_profiles(spark, sf01).toPandas()
    assert len(got) == 10 * len(feat.FEATURE_COLUMNS)
    for r in got.sample(60, random_state=2).itertuples():
        v = data.loc[data.cluster == r.cluster, r.feature].astype(float).replace([np.inf, -np.inf], np.nan).dropna()
        assert r.n_fighters == (data.cluster == r.cluster).sum()
        assert (len(v) == 0 and pd.isna(r.mean_value)) or math.isclose(r.mean_value, v.mean(), rel_tol=1e-9)


def test_cluster_exemplars_are_nearest(spark, sf01):
    proj = jobs.pca_project(spark, sf01).toPandas().set_index("fighter_id")
    cl = jobs.assign_styles(spark, sf01).toPandas().set_index("fighter_id")["cluster"]
    pts = proj[[f"pc{k + 1}" for k in range(10)]]
    cents = {c: pts.loc[cl[cl == c].index].mean().to_numpy() for c in range(10)}
    got = jobs.cluster_exemplars(spark, sf01).toPandas()
    for c in range(10):
        d = np.sqrt(((pts.to_numpy() - cents[c]) ** 2).sum(axis=1))
        order = sorted(zip(d, pts.index))[:10]
        mine = got[got.cluster == c].sort_values("rank")
        assert list(mine.fighter_id) == [f for _, f in order]
        assert np.allclose(mine.distance, [x for x, _ in order])


def test_label_matchups_match_pandas(spark, sf01):
    cl = jobs.assign_styles(spark, sf01).toPandas().set_index("fighter_id")["cluster"].to_dict()
    fights = duck("SELECT DISTINCT fight_id, fighter_1_id, fighter_2_id, winner_id, method FROM fights", sf01)
    expected = set()
    for f in fights.itertuples():
        if f.winner_id not in (f.fighter_1_id, f.fighter_2_id):
            continue
        loser = f.fighter_2_id if f.winner_id == f.fighter_1_id else f.fighter_1_id
        if f.winner_id in cl and loser in cl:
            expected.add((f.fight_id, f.winner_id, loser, cl[f.winner_id], cl[loser], f.method))
    got = {tuple(r) for r in jobs.label_matchups(spark, sf01).collect()}
    assert got == expected


def test_sweep_has_every_k_and_too_few_points_are_an_error(spark):
    points = spark.createDataFrame([(float(i), 0.0) for i in range(4)], "pc1 double, pc2 double")
    sweep = st.kmeans_sweep(points, range(2, 7), cols=["pc1", "pc2"])
    assert [r[0] for r in sweep] == [2, 3, 4, 5, 6] and [r[1] is None for r in sweep] == [False, False, True, True, True]
    with pytest.raises(ValueError, match="10 clusters"):
        st.fit_kmeans(points, 10, n=2)
