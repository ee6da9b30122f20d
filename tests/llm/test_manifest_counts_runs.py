"""The manifest, token counts and periodic runs against plain Python, on small tables; every text is made up for the tests."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from cagestat.llm import manifest, periodic_runs, token_counts

DOCS = "doc_id long, source string, lang string, n_chars long, text string, root string, runs int, digest string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def record(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes, fanout):
    """A tree's root, and each node's siblings as one text a step."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place // fanout * fanout:(place // fanout + 1) * fanout]
            own = place % fanout
            paths[i].append(("".join(run[:own]), "".join(run[own + 1:])))
        at = [place // fanout for place in at]
        nodes = [digest(*nodes[k:k + fanout]) for k in range(0, len(nodes), fanout)]
    return nodes[0], paths


@pytest.fixture(scope="module")
def docs(spark):
    """Sources of one to 300 rows, null and empty values, a repeated row, and columns with clashing names."""
    rows = [(i, f"s{i % 7 % 3}" if i % 50 else None, None if i % 9 == 0 else "é", i, f"Text {i}", "x", 1, "y") for i in range(400)]
    rows += [(500, "lone", "de", None, None, "x", 1, "y"), (501, "", "de", 0, "", "x", 1, "y"), rows[3]]
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.mark.parametrize("fanout", [2, 16])
def test_manifest_proves_every_record(docs, fanout):
    leaves = docs.withColumn("leaf", manifest.record_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars", "text"))))
    proved = manifest.prove(leaves, "source", "doc_id", fanout=fanout).withColumn(
        "folded", manifest.folded(F.col("leaf"), F.col("path"))).collect()
    rows = sorted(docs.collect(), key=lambda r: (r.source is not None, (r.source or "").encode(), r.doc_id))
    groups = {}
    for r in rows:
        groups.setdefault(r.source, []).append((r.doc_id, record(r.doc_id, r.source, r.lang, r.n_chars, r.text)))
    trees = [climb([leaf for _, leaf in own], fanout) for own in groups.values()]
    root, tops = climb([subroot for subroot, _ in trees], fanout)
    expected = sorted((doc, leaf, subroot, root, path + top) for own, (subroot, paths), top in zip(groups.values(), trees, tops)
                      for (doc, leaf), path in zip(own, paths))
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, [tuple(step) for step in r.path]) for r in proved) == expected
    assert all(r.folded == root for r in proved)


def test_manifest_finds_changed_copies_and_takes_an_empty_table(docs):
    received = docs.withColumn("received", F.when(F.col("doc_id") == 5, "text 5").otherwise(F.col("text")))
    got = manifest.verify_copies(received).collect()
    assert len(got) == docs.count() and {r.doc_id for r in got if not r.verified} == {5}
    assert manifest.verify_copies(received.limit(0)).count() == 0


def test_token_counts_come_from_the_cache(spark, docs, tmp_path):
    from sentencepiece import SentencePieceProcessor

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    long = " ".join(["wordy"] * 50_000)
    odd = spark.createDataFrame([(1, "a  <s> b"), (1, "a▁▁<s> b"), (None, long), (2, None), (3, ""), (4, "</s>\0 \n")], "doc_id long, text string")
    model = SentencePieceProcessor(model_file=file)
    for table in (docs.select("doc_id", "text"), odd, odd.limit(0)):
        got = token_counts.count_tokens(table.withColumn("digest", F.lit("x")), file, str(tmp_path)).collect()
        expected = [(r.doc_id or 0, len((r.text or "").encode()), len(model.encode(r.text or ""))) for r in table.collect()]
        assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in got) == sorted(expected)
    stored = spark.read.parquet(f"{tmp_path}/*")
    assert stored.count() == stored.select("digest").distinct().count() == 401 + 3
    before = set(os.listdir(tmp_path))
    token_counts.count_tokens(odd, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), str(tmp_path)).collect()
    assert len(set(os.listdir(tmp_path)) - before) == 1, "another tokenizer has counts of its own"


def runs_by_comparison(words):
    """Every run, found by comparing all words at each distance."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(6, 4 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_periodic_runs(spark):
    rnd = random.Random(4)
    texts = [None, "", " \n", "a a a a a", "a a a a a a", "A a A a A a A a", "\0 \0 \0 \0 \0 \0", "é\x85é " * 9, "x " * 30_000]
    for _ in range(400):
        words = [rnd.choice("abcde"[:rnd.choice([2, 3, 5])]) for _ in range(rnd.randrange(1, 70))]
        period, start = rnd.randrange(1, 9), rnd.randrange(len(words))
        for i in range(start + period, len(words)):
            words[i] = words[i - period]
        texts.append(rnd.choice([" ", "\n", "\t "]).join([*words, *words[:rnd.randrange(9)]]))
    table = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    for r in periodic_runs.with_runs(table).withColumn("best", periodic_runs.strongest(F.col("runs"))).collect():
        words = (r.text or "").encode().split()
        runs = runs_by_comparison(words) if r.doc_id != 8 else [(0, 30_000, 1)]
        assert [tuple(run) for run in r.runs] == sorted(runs, key=lambda run: (run[0], run[2]))
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r.collapsed == b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        assert (r.best is None) == (not runs)
        if runs:
            assert r.best.length / r.best.period == max(length / period for _, length, period in runs)
    assert periodic_runs.collapse_documents(table.limit(0)).count() == 0
