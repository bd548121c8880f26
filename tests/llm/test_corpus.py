"""Operators that compare rows with each other, web pages and archives, against brute force and round trips."""

import gzip
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellcast.llm import components, neighbours, simhash, warc, wrappers
from cellcast.session import state_path


def brute_components(values, linked):
    """The smallest id reachable from each id."""
    ids = sorted(values)
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if root[a] > root[b] and linked(values[a], values[b]):
                    root[a], changed = root[b], True
    return root


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    base = [" ".join(rng.choices(words, k=200)) for _ in range(12)]
    texts = dict(enumerate(base))
    for i in range(12, 90):
        text = rng.choice(base).split(" ")
        for _ in range(rng.randrange(4)):
            text[rng.randrange(len(text))] = rng.choice(words)
        texts[i] = "\t".join(text).upper() if i % 3 else " ".join(text)
    texts |= {90: None, 91: "", 92: " \n", 93: "two words", 94: "Two  words"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id bigint, text string, fingerprint string")
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(texts)
    prints = {i: simhash.simhash((t or "").encode(), 4) for i, t in texts.items()}
    roots = brute_components(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    assert {r["doc_id"]: r["component_id"] for r in rows} == roots
    assert {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in rows} == prints
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("radius", [0, 1, 4, 6])
def test_bit_sliced_distances(radius):
    rng = np.random.default_rng(radius)
    prints = rng.integers(0, 1 << 63, 150, dtype=np.uint64)
    prints[75:] = prints[:75] ^ np.array([sum(1 << int(b) for b in rng.choice(64, k % 9, replace=False)) for k in range(75)], np.uint64)
    near = simhash.within(prints, simhash.bit_planes(prints), radius)
    bits = np.unpackbits(near.view(np.uint8), axis=1, bitorder="little")[:, :150].astype(bool)
    assert (bits == (np.bitwise_count(prints[:, None] ^ prints[None, :]) <= radius)).all()


def test_large_buckets_lose_no_link(spark, monkeypatch):
    """Many fingerprints around one centre share every bucket; parts of a bucket must still meet."""
    monkeypatch.setattr(simhash, "PART", 16)
    rng = random.Random(3)
    prints = sorted({0x0123456789ABCDEF ^ sum(1 << b for b in rng.sample(range(63), rng.randrange(4, 7))) for _ in range(120)})
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint bigint"), 4)
    roots = {r["node"]: r["root"] for r in components.connected_components(links).collect()}
    expected = brute_components(dict(zip(prints, prints, strict=True)), lambda a, b: (a ^ b).bit_count() <= 4)
    assert {p: roots.get(p, p) for p in prints} == expected


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(3, 3), (200, 199)]
    roots = {r["node"]: r["root"] for r in components.connected_components(spark.createDataFrame(links, "src bigint, dst bigint")).collect()}
    assert roots == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 60)} | {199: 199, 200: 199}


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(10, 16))
    vectors = (centres[rng.integers(0, 10, 900)] + rng.normal(size=(900, 16)) * 0.6).astype(np.float32)
    vectors[300:420] = vectors[0]  # one vector many times over: ties go to the smaller id
    rows = [(i, v.tolist(), 0.0) for i, v in enumerate(vectors)]
    rows += [(900, None, 0.0), (901, [0.0] * 16, 0.0), (902, [float("nan")] * 16, 0.0), (903, [None] * 16, 0.0), (904, [1.0, 2.0], 0.0)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, score double")
    usable = neighbours.usable_vectors(table, "vec_id", "embedding")
    index = neighbours.build_index(usable, k=6, shard_rows=300)
    found = neighbours.search_index(index, usable.where("vec_id % 50 = 0 or vec_id = 904"), k=5).toPandas()
    exact = vectors.astype(float)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    hits = 0
    assert set(found["query_id"]) == set(range(0, 900, 50))
    for query, own in found.sort_values("rank").groupby("query_id"):
        scores = np.round(exact @ exact[query], 12)
        scores[query] = -2
        best = np.lexsort((np.arange(900), -scores))[:5]
        hits += len(set(best) & set(own["vec_id"]))
        assert list(own["rank"]) == [1, 2, 3, 4, 5]
        assert np.allclose(own["score"], scores[own["vec_id"]])
    assert hits >= 0.9 * 5 * found["query_id"].nunique()
    assert list(found[found["query_id"] == 0].sort_values("rank")["vec_id"]) == [300, 301, 302, 303, 304]
    nothing = neighbours.build_index(usable.limit(0), k=6)
    assert neighbours.search_index(nothing, usable.limit(0), k=5).count() == 0


def test_repeated_ids_leave_places_to_others(spark):
    rows = [(1, [1.0, 0.0])] * 8 + [(i, [1.0, 0.0]) for i in range(2, 6)] + [(0, [1.0, 0.1])] * 3 + [(6, [1.0, 0.2]), (6, [1.0, 0.3])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, vector array<double>")
    found = neighbours.search_index(neighbours.build_index(vectors, k=7), vectors.where("vec_id = 0"), k=6)
    assert [(r["rank"], r["vec_id"]) for r in found.orderBy("rank").collect()] == [(1, 6), (2, 1), (3, 2), (4, 3), (5, 4), (6, 5)]


def test_archives_round_trip(spark):
    rng = random.Random(6)
    long = "".join(rng.choices("abcdefgh<>/é", k=30_000))
    html = [long, "<p>short</p>", "<p>short</p>", None, "", "x" * 100, "x" * 100, "x" * 99, "x" * 99, long, "WARC/1.1\r\n\r\n\x1f"]
    html += ["".join(rng.choices("01", k=rng.randrange(3000))) for _ in range(60)]
    rows = [(len(html) - i, None if i == 2 else f"http://a.example/ {i}\r\nX: y", t, "z") for i, t in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, payload string").repartition(3)
    files = warc.write_archives(pages, state_path(spark, "archive-test"))
    for range_bytes in (64, 1000, 1 << 20):
        found = {r["page_id"]: r for r in warc.read_archives(files, range_bytes).collect()}
        assert len(found) == len(html)
        for page_id, _, text, _ in rows:
            data, row = (text or "").encode(), found[page_id]
            first = min(i for i, _, t, _ in rows if t == text) if len(data) >= 100 else page_id
            assert (row["payload_bytes"], row["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
            assert (row["record_type"], row["refers_to"]) == (("response", None) if first == page_id else ("revisit", first))
            assert row["payload"] == (data if first == page_id else None)
    for row in files.collect():  # any gzip tool can read the files
        with gzip.open(row["path"].removeprefix("file:")) as file:
            assert file.read().count(b"WARC-Record-ID") == row["records"]
        assert os.path.getsize(row["path"].removeprefix("file:")) == row["length"]
    assert warc.read_archives(warc.write_archives(pages.limit(0), state_path(spark, "no-archive"))).count() == 0


def test_reader_passes_over_what_is_no_record(tmp_path):
    record = warc.gzip_member(warc.warc_record(1, None, b"payload", "0", None))
    path = tmp_path / "mixed.warc.gz"
    path.write_bytes(b"\x1f\x8b\x08junk" + record + gzip.compress(b"other data") + record + record[:-9])
    with open(path, "rb") as file:
        assert len(list(warc.members(file, 0, path.stat().st_size))) == 2


def page(template, i, paragraphs):
    """A made-up page in one of three layouts; only the first marks its article."""
    text = "".join(f"<p>{p}</p>" for p in paragraphs)
    menu = "".join(f'<li><a href="/{n}">section {n}</a></li>' for n in range(5))
    if template == 0:
        return f"<html><body><nav>{menu}</nav><article><h1>Title {i}</h1>{text}<div class='share'>tell a friend</div></article><footer>f {i}</footer>"
    if template == 1:
        return (
            f"<body><div id=top><ul>{menu}</ul></div><div class='cookie-notice'>We use cookies {i}</div><div class=c7><h1>Title {i}</h1>{text}"
            f"</div><div class='sidebar'><p>popular {i * 7}</p></div><div id='comments'><p>reader {i}: nice text</p></div></body>"
        )
    return (
        f"<body><header><b>Site</b></header><main><h1>Title {i}</h1><div>{text}</div><div>Write to us at any time</div>"
        f"<form><input name=q>search</form></main><aside>more {i}</aside><script>var a='<p>no</p>'</script></body>"
    )


def test_main_text_of_several_layouts(spark):
    rng = random.Random(9)
    words = "stone river &amp; light under caf&eacute; morning".split()
    rows, expected = [], {}
    for i in range(60):
        own = [" ".join(rng.choices(words, k=rng.randrange(8, 40))) for _ in range(rng.randrange(2, 7))]
        rows.append((i, f"https://host{i % 3}.example/{i}", page(i % 3, i, own), "x"))
        expected[i] = " ".join([f"Title {i}", *own]).replace("&amp;", "&").replace("&eacute;", "é")
    rows += [(60, None, None, "x"), (61, "no url", "", "x"), (62, "https://host0.example/", "plain words", "x"), (63, None, "<p>a<p>b<br>c &nbsp;d", "x")]
    expected |= {60: "", 61: "", 62: "plain words", 63: "a b c d"}
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, host string")
    found = {r["page_id"]: r["main_text"] for r in wrappers.main_text(pages).collect()}
    assert len(found) == len(rows)
    assert {i: found[i] for i in expected} == expected
    assert wrappers.main_text(pages.limit(0)).count() == 0


def test_every_layout_of_a_host_is_read(spark):
    """Made-up pages: two kinds of article, a main element with a site's word in its class, teasers beside an article."""
    starts = ["<article class='post news'>", "<article class='post sport'>", "<main class='content with-sidebar'>"]
    rows, expected = [], {}
    for i in range(24):
        start, text = starts[i % 4 % 3], f"text {i} " * (40 if i % 4 == 0 else 15)
        tag, teaser = start[1:].split(" ")[0], "<article class=card>teaser</article>" * (i % 4 < 2)
        rows.append((i, f"https://h.example/{i}", f"<nav>menu</nav>{start}<h1>Title {i}</h1><p>{text}</p></{tag}>{teaser}"))
        expected[i] = f"Title {i} {text}".strip()
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    assert {r["page_id"]: r["main_text"] for r in wrappers.main_text(pages).collect()} == expected


def test_templates_generalise():
    first = wrappers.as_template(wrappers.parse_page("<h1>a</h1><p>x</p><p>y</p><hr><div>same</div>"))
    second = wrappers.as_template(wrappers.parse_page("<h1>b</h1><table><tr><td>1</table><p>x</p><div>same</div>"))
    merged = wrappers.merge_parts(first, second)
    kinds = [(p.key, p.optional, p.repeated, p.text) for p in merged.parts]
    assert kinds == [("h1", False, False, None), ("table", True, False, ""), ("p", False, True, None), ("div", False, False, "same")]
    repeated = wrappers.as_template(wrappers.parse_page("<h2>a</h2><p>b</p>" * 3))
    assert [(p.key, p.repeated) for p in repeated.parts] == [("#group h2 p", True)]


def test_results_do_not_depend_on_partitions(spark):
    rows = [(i, f"https://h.example/{i}", page(1, i, [f"text {i} " * 9])) for i in range(12)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    one, many = (
        {r["page_id"]: r["main_text"] for r in wrappers.main_text(pages.repartition(n)).select("page_id", F.col("main_text")).collect()}
        for n in (1, 6)
    )
    assert one == many


def test_article_text_is_kept_whatever_it_is_called(spark):
    """Made-up pages whose article holds elements with names that sites also use for their own parts."""
    inner = [
        '<h2 id="related-work">Related work</h2>', '<p class="search">On search.</p>', '<div class="discussion">We discuss.</div>',
        '<section id="copyright">On copyright.</section>', '<p>A <span class="social">social</span> word.</p>', '<p data-id="share">We share.</p>',
        '<ul><li><a href="/a">First source</a></li><li><a href="/b">Second source</a></li></ul>',
    ]
    kept = "Related work On search. We discuss. On copyright. A social word. We share. First source Second source"
    dropped = '<div class="share-buttons">Share</div><div id="comments"><p>A reader writes.</p></div><aside>More</aside>'
    rows = [(i, f"https://h.example/{i}", f"<nav>menu</nav><article><h1>Title {i}</h1>{''.join(inner)}<p>End {i}.</p>{dropped}</article>") for i in range(4)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {r["page_id"]: r["main_text"] for r in wrappers.main_text(pages).collect()}
    assert found == {i: f"Title {i} {kept} End {i}." for i in range(4)}


def test_deeply_nested_pages_are_read(spark):
    text = "<nav>menu</nav><p>deep text</p>"
    rows = [(0, "<div>" * 700 + text + "</div>" * 700 + "<p>after</p>"), (1, "<div>" * 3000 + f"<article>{text}</article>"), (2, "<b class=ad>" * 3000 + "x")]
    pages = spark.createDataFrame([(i, None, h) for i, h in rows], "page_id bigint, url string, html string")
    found = {r["page_id"]: r["main_text"] for r in wrappers.main_text(pages).collect()}
    assert found[0] == "deep text after" and found[1] == "deep text" and len(found) == 3


def test_templates_stay_small_where_pages_have_their_own_ids():
    template = None
    for i in range(200):
        name = f"{chr(97 + i % 26)}{chr(97 + i // 26)}title"
        page = wrappers.as_template(wrappers.parse_page(f'<article id="post-{name}" class="tag-{name}"><h1>{i}</h1><p>text {i}</p></article>'))
        template = page if template is None else wrappers.merge_parts(template, page)
    assert len(template.parts) == 1


def test_ranges_are_read_by_several_tasks(spark):
    pages = spark.createDataFrame([(i, None, f"{i} " * 3000) for i in range(60)], "page_id bigint, url string, html string")
    files = warc.write_archives(pages, state_path(spark, "warc-tasks"))
    read = warc.read_archives(files, range_bytes=500)
    assert read.count() == 60 and read.select(F.spark_partition_id()).distinct().count() > 3


def test_far_blocks_are_abandoned():
    rng = np.random.default_rng(7)
    prints = rng.integers(0, 1 << 63, 1024, dtype=np.uint64)
    planes, read = simhash.bit_planes(prints), []

    class Counting(np.ndarray):
        def __getitem__(self, key):
            if isinstance(key, (int, np.integer)):
                read.append(self.shape[1])
            return super().__getitem__(key)

    near = simhash.within(prints[:64], planes.view(Counting), 4)
    assert (near == simhash.within(prints[:64], planes, 4)).all()
    assert read[0] == 16 and read[-1] == 1  # only the block that holds the fingerprints themselves is read to the end
