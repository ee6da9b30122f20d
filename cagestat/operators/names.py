"""Names that are alike, found without comparing every name with every other.

Two names that reach the token-set score share many pairs of neighbouring
letters.  So each name proposes partners by its rarest letter pairs only, as
many as must hold a shared one; a count of all shared pairs then leaves few for
the score itself.  No name that could reach the threshold is missed.

Where names can only mean each other at the same event or on the same day, they
are compared there alone: among all names of many years, the similar ones grow
with the square of their number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cagestat.functions.text import full_name, token_set, token_set_score_of
from cagestat.session import stored


def name_key(name: Column) -> Column:
    """A name's sorted distinct words, joined: names with equal keys score the same with any other."""
    return F.array_join(token_set(F.lower(name)), " ")


def letter_pairs(key: Column) -> Column:
    """The letter pairs of a key, blanks at both ends included; a repeated pair gets its number."""
    spaced = F.concat(F.lit(" "), key, F.lit(" "))
    pairs = F.transform(F.sequence(F.lit(1), F.length(key) + 1), lambda i: F.substr(spaced, i, F.lit(2)))
    return F.transform(pairs, lambda pair, i: F.concat(
        pair, F.size(F.filter(F.slice(pairs, 1, i), lambda earlier: earlier == pair)).cast("string")))


def shared_pairs(size: Column, threshold: int) -> Column:
    """How many of its ``size`` letter pairs a name shares at least with a longer one that scores ``threshold``.

    The score is 200 x LCS / (n + m), rounded, for lengths n <= m.  Of the LCS's
    neighbouring letters, all but n + m - 2 x LCS pairs stand together in both
    names, which leaves 3 x LCS - n - m + 1 with the blanks at both ends.
    Shared words alone that reach the score hold more pairs than that.
    """
    share = (threshold - 0.5) / 100
    return F.ceil((3 * share - 2) * (size - 1) + 1 - 1e-6).cast("int")


#: Words of 64 bits that mark a name's letter pairs, and its letters.
PAIR_WORDS, LETTER_WORDS = 4, 2


def _marks(items: Column, words: int) -> Column:
    """A bitmap of ``items`` by their hash: a mark that another name lacks is an item that it lacks."""
    places = F.transform(items, lambda item: F.pmod(F.xxhash64(item), F.lit(64 * words)).cast("int"))

    def marks(places: Column, word: int) -> Column:
        return F.aggregate(places, F.lit(0).cast("long"), lambda found, at: F.when(F.floor(at / 64) == word, found.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), at % 64))).otherwise(found))

    return F.transform(F.array(places), lambda p: F.struct(*[marks(p, word).alias(f"m{word}") for word in range(words)]))[0]


def pair_marks(key: Column) -> Column:
    """A bitmap of the key's letter pairs."""
    spaced = F.concat(F.lit(" "), key, F.lit(" "))
    return _marks(F.transform(F.sequence(F.lit(1), F.length(key) + 1), lambda i: F.substr(spaced, i, F.lit(2))), PAIR_WORDS)


def letter_marks(key: Column) -> Column:
    """A bitmap of the key's letters, in which a letter's first, second and further places differ."""
    letters = F.array_sort(F.transform(F.sequence(F.lit(1), F.length(key)), lambda i: F.substr(key, i, F.lit(1))))
    return F.transform(F.array(letters), lambda x: _marks(F.transform(x, lambda letter, i: F.concat(
        letter, (i - F.array_position(x, letter)).cast("string"))), LETTER_WORDS))[0]


def similar_names_at(left: DataFrame, right: DataFrame, on: list[str], threshold: int = 80) -> DataFrame:
    """The pairs of keys that score ``threshold`` among rows with equal ``on`` columns: on, left_name, right_name, score.

    Marks leave out most names before any text is compared: of their letter
    pairs, and of their letters, as many as the score takes must be shared.
    Names with fewer letters in common can only score by whole shared words.
    """
    # few bytes, but much to compare: a fixed number of partitions keeps all cores at it
    tasks = 4 * left.sparkSession.sparkContext.defaultParallelism

    def marked(names: DataFrame, side: str) -> DataFrame:
        key, size = F.col("name"), F.length("name")
        # a name is marked once, however many days or events it stands at
        once = names.where("name <> ''").repartition(tasks, "name").groupBy("name").agg(F.collect_set(F.struct(*on)).alias("at"))
        marked = once.select("at", key.alias(f"{side}_name"), size.alias(f"{side}_size"),
                             shared_pairs(size + 1, threshold).alias(f"{side}_least"),
                             pair_marks(key).alias(f"{side}_pairs"), letter_marks(key).alias(f"{side}_letters"))
        return marked.withColumn("at", F.explode("at")).select("*", "at.*").drop("at").repartition(tasks, *on)

    def lacking(short: str, long: str, marks: str, words: int) -> Column:
        return sum((F.bit_count(F.col(f"{short}_{marks}.m{word}").bitwiseAND(F.bitwise_not(F.col(f"{long}_{marks}.m{word}"))))
                    for word in range(words)), F.lit(0))

    def reaches(common: Column, sizes: Column) -> Column:
        return 400 * common >= (2 * threshold - 1) * sizes

    def fits(short: str, long: str) -> Column:
        size = F.col(f"{short}_size")
        words = F.length(F.array_join(F.array_intersect(F.split("left_name", " "), F.split("right_name", " ")), " "))
        return (size + 1 - lacking(short, long, "pairs", PAIR_WORDS) >= F.col(f"{short}_least")) & (
            reaches(size - lacking(short, long, "letters", LETTER_WORDS), size + F.col(f"{long}_size")) | reaches(words, words + size))

    close = F.when(F.col("left_size") <= F.col("right_size"), fits("left", "right")).otherwise(fits("right", "left"))
    near = marked(left, "left").join(marked(right, "right"), on).where(close).select(*on, "left_name", "right_name")
    score = token_set_score_of(F.split("left_name", " "), F.split("right_name", " "))
    # A filter by a generated column stays out of the join's condition: with the score's long code in it,
    # the loop over all pairs isn't compiled and takes several times as long.
    return near.withColumn("score", F.explode_outer(F.array(score))).where(F.col("score") >= threshold)


def similar_names(left: DataFrame, right: DataFrame, threshold: int = 80) -> DataFrame:
    """All pairs of keys (column ``name`` of each side) that score ``threshold``: left_name, right_name, score.

    ``threshold`` must be above 67: less similar names may share no letter pair.
    """
    return proposed_names(left, right, threshold).withColumn("score", token_set_score_of(
        F.split("left_name", " "), F.split("right_name", " "))).where(F.col("score") >= threshold)


def proposed_names(left: DataFrame, right: DataFrame, threshold: int) -> DataFrame:
    """The pairs of keys with letter pairs enough to reach ``threshold``."""
    if threshold <= 67:
        raise ValueError("names that score 67 or less can't be found by their letter pairs")
    names = stored(left.select("name", F.lit("left").alias("side")).union(right.select("name", F.lit("right")))
                   .where("name <> ''").distinct(), "names")
    spelt = names.select("side", "name", F.explode(letter_pairs(F.col("name"))).alias("pair"))
    rarity = spelt.groupBy("pair").count()
    rarest = F.transform(F.array_sort(F.collect_list(F.struct("count", "pair"))), lambda p: p["pair"])
    spelt = stored(spelt.join(rarity, "pair").groupBy("side", "name").agg(rarest.alias("pairs")), "letter_pairs")

    def proposed(short: str, long: str, fits: Column) -> DataFrame:
        least = shared_pairs(F.size("pairs"), threshold)
        proposing = F.slice("pairs", 1, F.size("pairs") - least + 1)
        a = spelt.where(F.col("side") == short).select(
            F.col("name").alias(f"{short}_name"), F.col("pairs").alias("short"), least.alias("least"), F.explode(proposing).alias("pair"))
        b = spelt.where(F.col("side") == long).select(
            F.col("name").alias(f"{long}_name"), F.col("pairs").alias("long"), F.explode("pairs").alias("pair"))
        shared = F.array_intersect("short", "long")
        # of all letter pairs that propose two names, the first one does
        return a.join(b, "pair").where(fits & (F.size(shared) >= F.col("least")) & (F.get(shared, F.lit(0)) == F.col("pair"))) \
            .select("left_name", "right_name")

    return proposed("left", "right", F.size("short") <= F.size("long")).union(
        proposed("right", "left", F.size("short") < F.size("long")))


def similar_fighters(printed: DataFrame, corners: DataFrame, fighters: DataFrame, on: list[str], threshold: int = 80) -> DataFrame:
    """The fighters whom a printed name may mean: on, name, fighter_id, score.

    ``printed`` has the columns ``on`` and ``name``, ``corners`` has ``on`` and
    ``fighter_id``: a name is held against those who fight at its event or day.
    A fighter is compared by full name, and by full name and nickname; the
    better score counts.
    """
    full = full_name(F.col("first_name"), F.col("last_name"))
    known = fighters.where(F.trim(full) != "").select("fighter_id", F.explode(F.array_distinct(F.array(
        name_key(full), name_key(F.concat_ws(" ", full, "nickname"))))).alias("right_name"))
    known = corners.select(*on, "fighter_id").distinct().join(known, "fighter_id")
    keyed = printed.select(*on, "name").distinct().withColumn("left_name", name_key(F.col("name")))
    similar = similar_names_at(keyed.select(*on, F.col("left_name").alias("name")), known.select(*on, F.col("right_name").alias("name")), on, threshold)
    return keyed.join(similar, [*on, "left_name"]).join(known, [*on, "right_name"]).groupBy(*on, "name", "fighter_id").agg(
        F.max("score").alias("score"))
