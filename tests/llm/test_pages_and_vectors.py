import gzip
import random
import time

from loadline.llm import nearest, warc
from loadline.llm.components import connected_components
from loadline.llm.main_text import extract_main_text, main_text

PAGE = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><ul><li>Menu</li></ul></nav>
<div class="ad">Buy this, now.</div><article><h1>Head &amp; line</h1><p>First  part,<b> bold</b>.<br><p>Second part.</p>
<ul><li>Point</li></ul><div class="comments"><p>I disagree, strongly.</p></div></article><footer>&copy; x</footer></body>"""


def test_main_text_keeps_the_article_only(spark):
    pages = spark.createDataFrame([(1, PAGE, "old"), (2, None, "old"), (3, "", "old"), (4, "Plain &lt;text&gt;", "old")], "page_id long, html string, text string")
    found = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert found == {1: "Head & line\n\nFirst part, bold.\n\nSecond part.\n\nPoint", 2: "", 3: "", 4: "Plain <text>"}


def test_path_scores_select_the_blocks_of_an_article():
    long = "This part of the text tells, at some length, what happened; it goes on for a while. " * 4
    long = long.strip()
    advert = "<div>Buy this, now.</div>"
    page = f"<article><h1>Head</h1><p>{long}</p>{advert}<h2>List</h2><ul><li>Point</li></ul><p>{long}</p></article>"
    assert main_text(page).split("\n\n") == ["Head", long, "List", "Point", long]
    intro = "The introduction is shorter, but it belongs to the text as well."
    sections = f"<section>{long}</section><section>{long}</section>"
    page = f"<body><ul><li>Menu</li></ul><div><h1>Head</h1><p>{intro}</p>{sections}</div>{advert}</body>"
    assert main_text(page).split("\n\n") == ["Head", intro, long, long]


def test_names_alone_do_not_remove_an_article():
    story = " ".join(["The council met, and after a long debate it agreed on a plan; work begins in May."] * 5)
    part = "The price rose by five per cent on Monday, its highest level since May, and fell again on Tuesday."
    assert main_text(f'<div class="comment"><p>{story}</p></div>') == story
    for name in ("share price", "alert level"):
        page = f'<article><p>{story}</p><div class="{name}"><p>{part}</p></div><div class="share">Share this</div></article>'
        assert main_text(page) == f"{story}\n\n{part}"
    remarks = f'<div class="comments"><p>{story}</p><p>{story}</p></div>'
    assert main_text(f"<p>{story}</p>{remarks}") == story
    teaser = "<article><h2>Another story</h2><p>It also rained, they say.</p></article>"
    assert main_text(f"<article><h1>One</h1><p>{story}</p></article>{teaser}") == f"One\n\n{story}"


def test_deeply_nested_pages_take_linear_time():
    for start in ("<div>", "<b>", "<p><b>x, y."):
        began = time.monotonic()
        assert main_text(start * 20_000 + "Some text, at last.").endswith("Some text, at last.")
        assert time.monotonic() - began < 8


def test_archives_read_back_what_was_written(spark, tmp_path):
    rows = [(3, "http://a/ b", "same"), (1, None, "same"), (2, "u", "WARC/1.1\r\n\r\n\r\ntrap"), (4, "u", None), (5, "u", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_pages(pages, str(tmp_path / "archive"))
    found = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path / "archive")).collect()}
    kinds = {int(k.rpartition(":")[2]): (r.record_type, r.full_length, r.refers_to) for k, r in found.items()}
    assert kinds == {
        1: ("response", 4, None),
        2: ("response", 18, None),
        3: ("revisit", 4, "urn:page:1"),
        4: ("response", 0, None),
        5: ("revisit", 0, "urn:page:4"),
    }


def test_pages_without_an_id_are_archived(spark, tmp_path):
    rows = [(None, "u", "same"), (7, "u", "same"), (None, "u", "other"), (None, "u", "other")]
    warc.write_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "archive"))
    found = warc.read_archives(spark, str(tmp_path / "archive")).collect()
    kinds = sorted((r.record_type, r.full_length, r.refers_to or "") for r in found)
    assert kinds == [("response", 4, ""), ("response", 5, ""), ("response", 5, ""), ("revisit", 4, "urn:page:7")]
    assert len({r.record_id for r in found}) == 4


def test_salvage_goes_on_after_damage():
    # Archives damaged on purpose.
    one, two, three = (warc.format_record(i, "u", f"page {i}".encode(), None) + warc.END for i in (1, 2, 3))
    broken = two.replace(b"page 2", b"page X")
    kinds = [(k, s, e) for k, s, e, *_ in warc.salvage(one + broken + three)]
    n = len(one)
    assert kinds == [("record", 0, n), ("gap", n, 2 * n), ("record", 2 * n, 3 * n)]
    packed = gzip.compress(one)
    data = packed + gzip.compress(two)[:-9] + gzip.compress(three) + b"rest"
    found = list(warc.salvage(data))
    # The second member is cut off, but its record is still whole.
    assert [f[0] for f in found] == ["record", "record", "gap", "record", "gap"] and found[-1][2] == len(data)
    assert [f[5] for f in found if f[0] == "record"] == [b"page 1", b"page 2", b"page 3"]
    # Records before and after a damaged one in the same member, and before the place where a member is cut.
    found = list(warc.salvage(gzip.compress(broken + three + broken + one)))
    assert [(f[0], f[5]) for f in found] == [("gap", b""), ("record", b"page 3"), ("gap", b""), ("record", b"page 1")]
    noise = warc.format_record(4, "u", random.Random(1).randbytes(5000), None) + warc.END
    found = list(warc.salvage(gzip.compress(one + two + noise)[:-2000] + gzip.compress(three)))
    assert [(f[0], f[5]) for f in found] == [("record", b"page 1"), ("record", b"page 2"), ("gap", b""), ("record", b"page 3")]
    assert list(warc.salvage(b"")) == []


def test_nearest_equals_scoring_everything(spark):
    rows = [(i, [float(i % 5) - 2, float(i % 3), 0.5]) for i in range(90)] + [(100, None), (101, [None, 1.0, 1.0]), (102, [float("nan")] * 3)]
    vectors = nearest.quantise(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 64.0)
    found = nearest.nearest(vectors.where("vec_id % 20 = 0"), vectors, 7).collect()
    whole = {i: [int(64 * x) for x in v] for i, v in rows[:90]}
    want = set()
    for q in range(0, 90, 20):
        scored = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scored[:7])}
    assert {tuple(r) for r in found} == want
    twice = vectors.where("vec_id = 20")
    again = nearest.nearest(twice.union(twice), vectors, 7).collect()
    assert sorted(map(tuple, again)) == sorted([r for r in want if r[0] == 20] * 2)
    few = vectors.where("vec_id < 3")
    assert nearest.nearest(few, few, 7).count() == 6
    assert nearest.nearest(few.limit(0), few, 7).count() == 0


def test_components_point_at_their_smallest_node(spark):
    links = spark.createDataFrame([(5, 4), (4, 3), (9, 8), (3, 7), (7, 7), (None, 1), (5, 4)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(4, 3), (5, 3), (7, 3), (9, 8)}
