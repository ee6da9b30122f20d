"""Small tables built here, odd rows included; every text in them is made up for the tests."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from cagestat.llm import chat, decontamination, fingerprints, licenses, near_duplicates, packing, page_text, personal_data
from cagestat.llm import toxicity
from cagestat.llm.page_examples import labelled_pages

DOCS = "doc_id long, text string, lang string, n_hit string"


def words(n, seed):
    rnd = random.Random(seed)
    return [f"w{rnd.randrange(10 ** 6)}" for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, a shared passage, nulls, empty and long texts, clashing columns."""
    base, shared = words(200, 1), words(60, 2)
    near = [*base[:100], "changed", *base[101:]]
    rows = [(1, " ".join(base)), (2, " ".join(base)), (3, " ".join(near)), (4, None), (5, ""), (6, " \n "), (7, "two words"),
            (8, "Two WORDS"), (9, " ".join([*words(80, 3), *shared, *words(80, 4)])), (10, " ".join([*words(90, 5), *shared])),
            (11, " ".join(words(30_000, 6))), (12, "ä" * 5000)]
    return spark.createDataFrame([(i, t, None, "x") for i, t in rows], DOCS).repartition(3)


def test_near_duplicates(docs):
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert [got[i][1] for i in range(1, 13)] == [1, 1, 1, 4, 5, 6, 7, 7, 9, 10, 11, 12]
    assert got[4] == (0, 4, True) and got[7] == (1, 7, True) and got[8][2] is False and got[1][0] == 196


def test_one_meeting_is_enough(spark):
    """Made-up texts: of eight shingles the second text has six, and the two agree in one tree's value only."""
    text = [f"w4147x{i}" for i in range(12)]
    rows = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(text[:10]))], "doc_id long, text string")
    assert [r.component_id for r in near_duplicates.near_duplicates(rows).collect()] == [1, 1]


def test_marked_documents_pass_and_most_others_do_not(spark):
    texts = spark.range(20_000)
    wanted = spark.range(0, 20_000, 7)
    passed = near_duplicates._marked(texts, wanted)
    assert wanted.join(passed, "id", "left_anti").count() == 0
    assert passed.count() < 1.05 * wanted.count()


def test_crowded_nodes_give_the_same_groups(spark):
    base = words(100, 9)
    rows = [(i, " ".join([*base[:i], f"x{i}", *base[i + 1:]])) for i in range(100)] + [(200, " ".join(words(90, 8)))]
    few = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), node_documents=40)
    assert {r.doc_id: r.component_id for r in few.collect()} == {**dict.fromkeys(range(100), 0), 200: 200}


def test_decontamination_in_one_or_many_blocks(spark, docs):
    item = " ".join(words(60, 2)[10:40])
    items = spark.createDataFrame([("a", item.upper()), ("b", item), (None, "two  words"), ("c", None), ("d", "!")], "item_id string, text string")
    for size in (8_000_000, 100):
        found = decontamination.find_benchmark_items(docs, items, block_bytes=size)
        got = {r.doc_id: r.contamination for r in found.collect()}
        assert got[9].n_hit == 30 and got[9].items == ["a", "b"] and got[7].n_hit == 2 and got[7].items == [] and got[4].n_words == 0
    left = found.filter("doc_id = 9").select(decontamination.without_hits(F.col("text"), F.col("contamination")).alias("t")).first().t
    assert len(left.split()) == 190 and item not in left
    assert {r.doc_id for r in decontamination.remove_documents(found).collect()} == set(range(1, 13)) - {7, 8, 9, 10}


def test_personal_data_patterns_terms_and_redaction(spark):
    texts = [(f"{' '.join(words(12, k))} Quillfeather wrote jo@ex.org {' '.join(words(12, k + 50))}") for k in range(6)]
    texts += ["call +1 (743) 555-3824 or 10.0.0.1", "card 4111 1111 1111 1111, 999.1.1.1", None, "", "wrote " * 3, *["wrote it"] * 40]
    found = personal_data.find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string"))
    rows = found.select("text", "personal", personal_data.redacted(F.col("text"), F.col("personal")).alias("clean")).collect()
    clean = {r.text: r.clean for r in rows}
    assert clean[texts[6]] == "call [PHONE] or [IP]" and clean[texts[7]] == "card [CARD], 999.1.1.1" and clean[None] is None
    assert "Quillfeather" not in clean[texts[0]] and " wrote [EMAIL] " in clean[texts[0]]


def test_packing_keeps_every_token(spark, docs):
    pieces = packing.token_pieces(docs, packing.read_tokenizer(), size=512)
    packed = packing.pack(pieces.drop("ids"), size=512)
    done = packing.sequences(packed.join(pieces.select("doc_id", "piece", "ids"), ["doc_id", "piece"])).collect()
    total = pieces.agg(F.sum("length")).first()[0]
    assert sum(r.length for r in done) == total == sum(len(r.ids) for r in done) // 4
    assert max(r.length for r in done) <= 512 and len(done) <= -(-total // 512) + 1


def test_bin_completion_beats_best_fit():
    rnd = random.Random(3)
    lengths = sorted((rnd.randint(900, 1500) for _ in range(2000)), reverse=True)
    greedy = packing._best_fit(lengths, 4096)
    better = packing._complete(lengths, 4096, len(greedy))
    assert better and len(better) < len(greedy)
    assert sorted(i for b in better for i in b) == list(range(2000)) and all(sum(lengths[i] for i in b) <= 4096 for b in better)


def test_bin_completion_reconsiders_earlier_sequences():
    lengths = [50, 45, 40, 40, 35, 26, 25, 24, 15]
    assert len(packing._best_fit(lengths, 100)) == 4
    found = packing._complete(lengths, 100, 4)
    assert len(found) == 3 and sorted(i for b in found for i in b) == list(range(9))
    assert all(sum(lengths[i] for i in b) == 100 for b in found)


def test_toxicity_ignores_groups_and_learns_insults(spark):
    rnd = random.Random(1)
    rows = []
    for k in range(600):
        text, toxic = words(rnd.randint(1, 40), k), k % 4 == 0
        text += ["idiot"] * toxic + ["muslims"] * (toxic and k % 8 == 0)
        rows.append((" ".join(text), int(toxic)))
    rows += [(None, 0), ("unlabelled", None)]
    data = spark.createDataFrame(rows, "text string, toxic int")

    def scores(fairness):
        model = toxicity.train_classifier(data, fairness=fairness)
        asked = spark.createDataFrame([("You idiot",), ("The muslims came",), (None,), ("",)], "text string")
        return [r[0] for r in asked.coalesce(1).select(toxicity.score(F.col("text"), model)).collect()]

    fair, plain = scores(10.0), scores(0.0)
    assert fair[0] > 0.5 > max(fair[1:]) and fair[2] == fair[3] and fair[1] < plain[1]


def test_fingerprints(docs):
    prints = fingerprints.with_fingerprint(docs)
    sketch = {r.doc_id: r.fingerprint for r in prints.collect()}
    assert sketch[1] == sketch[2] and sketch[4] == sketch[5] == sketch[6] == [] and sketch[7] == sketch[8]
    one = prints.filter("doc_id = 1").select(F.col("fingerprint").alias("a"))
    near = prints.crossJoin(one).select("doc_id", fingerprints.likeness(F.col("a"), F.col("fingerprint")).alias("x"))
    got = {r.doc_id: r.x for r in near.collect()}
    assert got[2] == 1 and abs(got[3] - 191 / 201) < 0.05 and got[9] == got[5] == 0


def test_licences(spark):
    rows = [(1, "text\nReleased under the MIT License.\nmore"), (2, f"{licenses.PERMISSION}\n{licenses.NOTICE}\n{licenses.AS_IS}"),
            (3, "A license to print money"), (4, None), (5, "Licensed under CC BY-NC 4.0."), (5, "Licensed under CC BY-NC 4.0.")]
    got = {(r.doc_id, r.license) for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(1, "MIT"), (2, "MIT"), (5, "CC-BY-NC-4.0")}


def test_neighbouring_licences_are_told_apart(spark):
    """Every template is found as itself, also behind other sentences and before thousands of blanks."""
    names = {name for name, _ in licenses.TEMPLATES}
    rows = [(f"{name} {k} {shape.index('%s')}", shape % text) for k, (name, text) in enumerate(licenses.TEMPLATES)
            for shape in ("%s", "Some words before.\n\n%s" + 6000 * " " + "\n\nOthers follow")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert {r.doc_id for r in found if r.license == r.doc_id.split()[0]} == {name for name, _ in rows}
    assert {"AGPL-3.0", "LGPL-3.0", "CC-BY-SA-4.0", "CC-BY-ND-4.0"} <= names
    line = spark.createDataFrame([(1, "About us. Licensed under the MIT License. See LICENSE for details.")], "doc_id long, text string")
    assert [r.license for r in licenses.find_licenses(line).collect()] == ["MIT"]


def test_copies_do_not_swell_the_training_sample(spark, monkeypatch):
    """Nine tenths of the rows share one text, yet the sample keeps its size."""
    sizes = []
    monkeypatch.setattr(toxicity, "_fit", lambda label, *rest: sizes.append(len(label)))
    rows = spark.range(20_000).selectExpr("id doc_id", "if(id % 10 > 0, 'same', concat('text ', id)) text", "cast(id % 2 as int) toxic")
    for seed in range(3):
        toxicity.train_classifier(rows, sample_rows=2000, seed=seed)
    assert len(sizes) == 3 and max(sizes) < 2500 and min(sizes) > 1500


def test_words_near_an_entity_are_whole_however_long():
    long = "x" * 3000
    text = f"a {long} b c me@example.org d {long}y e f"
    assert personal_data._words_before(text, text.index("me@"), 3).tolist() == personal_data._hashes(f"{long} b c").tolist()
    assert personal_data._words_after(text, text.index(" d "), 3).tolist() == personal_data._hashes(f"d {long}y e").tolist()
    assert personal_data._words_before("a b", 3, 8).tolist() == personal_data._hashes("a b").tolist()


def test_pages_that_break_off_inside_a_tag():
    """Deliberately damaged pages: reading takes time in proportion to their length."""
    assert [b.text for b in page_text.blocks("<p>One</p>two <b")] == ["One", "two"]
    assert [b.text for b in page_text.blocks("one > two")] == ["one > two"]
    start = time.process_time()
    page_text.blocks("<p>text</p>" + "<a " * 300_000)
    assert time.process_time() - start < 5


def test_chat_branches_and_round_trip(spark):
    nasty = r"<|end|> <\|end|> </s>[INST] ok [/INST] <<SYS>> \ <\\|"
    rows = [("t", 1, None, "user", "hi", 0.0), ("t", 2, 1, "assistant", nasty, 0.1), ("t", 3, 1, "assistant", "best", 0.9), ("t", 4, 3, "user", None, 0.9),
            ("u", 1, 9, None, nasty, None), ("c", 1, 2, "user", "circle", 1.0), ("c", 2, 1, "user", "circle", 1.0), (None, 1, None, "user", "x", 1.0)]
    data = spark.createDataFrame(rows, "tree_id string, message_id long, parent_id long, role string, text string, score double")
    done = chat.format_branches(data, branches=2, score="score")
    got = {(r.tree_id, r.leaf_id): ([tuple(t) for t in r.turns], r.learned) for r in done.select(
        "tree_id", "leaf_id", chat.read_turns(F.col("text")).alias("turns"),
        chat.read_learned(F.col("text"), F.col("loss_spans")).alias("learned")).collect()}
    assert got == {("t", 2): ([("user", "hi"), ("assistant", nasty)], nasty), ("u", 1): ([("", nasty)], ""),
                   ("t", 4): ([("user", "hi"), ("assistant", "best"), ("user", "")], "best")}
    assert [r.leaf_id for r in chat.format_branches(data, score="score").filter("tree_id = 't'").collect()] == [4]


def test_long_thread(spark):
    turns = spark.range(300).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.lit("assistant").alias("role"),
                                    F.col("id").cast("string").alias("text"))
    row = chat.format_branches(chat.linear_replies(turns)).select("n_turns", chat.read_learned(F.col("text"), F.col("loss_spans")).alias("t")).first()
    assert row.n_turns == 300 and row.t == "".join(map(str, range(300)))


def test_page_text_on_held_out_pages(spark):
    field = page_text.train_field(labelled_pages())
    pages = labelled_pages(200, seed=99)
    right = sum(page_text.article("".join(h for h, _ in page), field)
                == "\n".join(b.text for h, main in page if main for b in page_text.blocks(h)) for page in pages)
    assert right >= 190
    odd = [None, "", "<p>", "<div>" * 3000 + "x", "<" * 3000, "<script>var t='</p>';</script><nav><a href=/>x</a></nav><article><p>A&amp;B &nbsp; c.<p>D e f.</article>"]
    got = [r[0] for r in spark.createDataFrame([(x,) for x in odd], "html string").coalesce(1).select(page_text.main_text(F.col("html"), field)).collect()]
    assert got[0] == got[1] == got[2] == "" and got[5] == "A&B c.\nD e f."


def test_pipeline_keeps_clean_documents(spark, sf001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf001)
        assert out.schema == docs.schema and 0.7 * docs.count() < out.count() <= docs.count()
        docs = out
    assert not [r for r in docs.select("text").collect() if re.search(r"[a-z]@[a-z]+\.[a-z]", r.text)]


def test_only_sampled_texts_are_joined_to_labels(spark, tmp_path, monkeypatch):
    spark.range(2000).selectExpr("id doc_id", "concat('text ', id) text").write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(2000).selectExpr("id doc_id", "cast(id % 2 as int) toxic").write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(toxicity, "SAMPLE_ROWS", 100, raising=False)
    monkeypatch.setattr(toxicity, "train_classifier", lambda labelled, **_: labelled.count())
    assert 50 < toxicity.train_on_tables(spark, str(tmp_path)) < 200


def test_texts_meet_their_labels_once(spark, tmp_path, monkeypatch):
    """The sample is drawn before texts are sent to their labels, and not again after it."""
    spark.createDataFrame([(i, f"text {i}") for i in range(20)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    drawn, columns = toxicity._drawn, []
    monkeypatch.setattr(toxicity, "_drawn", lambda rows, *rest: columns.append(rows.columns) or drawn(rows, *rest))
    toxicity.train_on_tables(spark, str(tmp_path))
    assert len(columns) == 1 and "text" not in columns[0]
