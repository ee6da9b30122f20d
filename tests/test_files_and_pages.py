import os
import tempfile

import pyarrow as pa
from pyspark.sql import Row
from pyspark.sql import functions as F

from cagestat.operators import fight_pages
from cagestat.plans import jobs
from cagestat.sources import jsonlog, pages as pg
from conftest import duck


def test_concatenated_json_flags_bad_objects(spark):
    # made-up log text: two good pretty-printed objects around a truncated one
    text = ('{\n  "timestamp": "2024-01-01T00:00:00Z",\n  "bout_id": "b1",\n  "lines": []\n}\n'
            '{\n  "timestamp": "2024-01-01T00:00:15Z",\n  "bout_id": \n'
            '{\n  "timestamp": "2024-01-01T00:00:30Z",\n  "bout_id": "b2",\n  "lines": '
            '[{"book": "x", "market": "h2h", "name": "A", "price": 1.5, "point": null}]\n}\n')
    folder = tempfile.mkdtemp(prefix="run-")
    with open(os.path.join(folder, "log.jsonl"), "w") as fh:
        fh.write(text)
    objs = jsonlog.scan_concatenated_json(spark, folder).collect()
    assert [o.valid for o in objs] == [True, False, True]
    assert [o.record.bout_id for o in objs if o.valid] == ["b1", "b2"]
    lines = jsonlog.odds_log_lines(jsonlog.scan_concatenated_json(spark, folder)).collect()
    assert [(r.bout_id, r.book, r.price) for r in lines] == [("b2", "x", 1.5)]


def test_scan_pages_tags_every_page(spark, sf001):
    got = jobs.scan_pages(spark, sf001)
    assert got.columns == ["url", "kind", "html"]
    assert got.count() == duck("SELECT count(*) AS n FROM pages", sf001).n[0]
    df = spark.createDataFrame([(1, "http://s.test/fight-details/ab", "", 200), (2, "http://s.test/x", "", 404)],
                               "page_id bigint, url string, html string, status int")
    assert [(r.page_id, r.kind) for r in pg.scan_pages(df).collect()] == [(1, "fight")]


def test_cells_and_typing_of_a_small_page(spark):
    # a made-up fight page in the stats-site layout
    html = ('<div><a href="http://s.test/fighter-details/f1">A</a><a href="http://s.test/fighter-details/f2">B</a></div>'
            '<table><thead><tr><th>Fighter</th><th>KD</th><th>Sig. str.</th><th>Sig. str. %</th><th>Ctrl</th></tr></thead>'
            '<tbody><tr><td><p>A</p><p>B</p></td><td><p>1</p><p>0</p></td><td><p>10 of 20</p><p>---</p></td>'
            '<td><p>50%</p><p>---</p></td><td><p>1:05</p><p>--</p></td></tr></tbody></table>'
            '<table><thead><tr><th>Fighter</th><th>KD</th><th>Sig. str.</th></tr></thead><tbody>'
            '<thead><th colspan="3">Round 1</th></thead><tr><td><p>A</p><p>B</p></td><td><p>1</p><p>0</p></td>'
            '<td><p>10 of 20</p><p>x of y</p></td></tr></tbody></table>')
    pages = spark.createDataFrame([(7, "http://s.test/fight-details/abc", html)], "page_id bigint, url string, html string")
    cells = pg.extract_page_cells(pages)
    tot = {r.corner: r for r in fight_pages.type_fight_totals(cells).collect()}
    assert (tot[1].kd, tot[1].sig_str_land, tot[1].sig_str_att, tot[1].sig_str_pct, tot[1].ctrl_s) == (1, 10, 20, 50.0, 65)
    assert (tot[2].kd, tot[2].sig_str_land, tot[2].sig_str_pct, tot[2].ctrl_s, tot[2].fighter_url) == \
        (0, 0, 0.0, None, "http://s.test/fighter-details/f2")
    rs = {(r.corner, r.label): r for r in fight_pages.type_round_stats(cells).collect()}
    assert rs[(2, "Sig. str.")].kind == "invalid" and rs[(2, "Sig. str.")].raw == "x of y"
    assert rs[(1, "Sig. str.")].round == 1 and rs[(1, "Sig. str.")].landed == 10
    bad = spark.createDataFrame([(8, "http://s.test/fight-details/z", None)], "page_id bigint, url string, html string")
    assert pg.extract_page_cells(bad).where(F.col("error").isNotNull()).count() == 0


def test_json_documents_read_back_both_layouts(spark, sf001):
    docs = jobs.nest_scorecard_documents(spark, sf001)
    folder = tempfile.mkdtemp(prefix="run-")
    docs.write.json(os.path.join(folder, "lines"))
    back = jsonlog.scan_json_documents(spark, os.path.join(folder, "lines"), docs.schema)
    assert back.count() == docs.count()
    # one file holding a JSON array of documents
    rows = [r.j for r in docs.select(F.to_json(F.struct(*docs.columns)).alias("j")).collect()]
    os.makedirs(os.path.join(folder, "array"))
    with open(os.path.join(folder, "array", "docs.json"), "w") as fh:
        fh.write("[\n" + ",\n".join(rows) + "\n]\n")
    arr = jsonlog.scan_json_documents(spark, os.path.join(folder, "array"), docs.schema, one_array_per_file=True)
    assert sorted(r.event_url for r in arr.collect()) == sorted(r.event_url for r in docs.collect())


def test_latest_decision_event_is_first_listed(spark, sf001):
    from cagestat.operators import events as ev
    de = spark.read.parquet(os.path.join(sf001, "decision_events.parquet"))
    top = ev.latest_decision_events(de).collect()
    assert [r.list_pos for r in top] == [duck("SELECT min(list_pos) AS m FROM decision_events", sf001).m[0]]


def test_page_files_read_like_a_pages_table(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    os.makedirs(os.path.join(folder, "fight-details"))
    # made-up page files
    with open(os.path.join(folder, "fight-details", "abc.html"), "w") as fh:
        fh.write("<html><body><p>é</p></body></html>")
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("not a page")
    pages = pg.read_page_files(spark, folder, url_prefix="http://s.test")
    rows = pages.collect()
    assert [(r.url, r.html) for r in rows] == [("http://s.test/fight-details/abc.html",
                                                "<html><body><p>é</p></body></html>")]
    assert [r.kind for r in pg.scan_pages(pages).collect()] == ["fight"]


def test_cells_of_many_pages_are_not_held_at_once():
    html = "<table><thead><tr><th>Fighter</th><th>KD</th></tr></thead><tr><td>x</td><td><p>1</p><p>0</p></td></tr></table>"
    batch = pa.RecordBatch.from_pydict({"page_id": list(range(1000)), "url": ["u"] * 1000, "html": [html] * 1000})
    sizes = [cells.num_rows for cells in pg._extract_batches(iter([batch]))]
    assert sum(sizes) == 3000 and max(sizes) <= 300
