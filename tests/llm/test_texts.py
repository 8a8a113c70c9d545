"""Line de-duplication, HTML rendering, archives, fingerprints and quality on small made-up inputs."""

import random

import pytest
from pyspark.sql import functions as F

from flocklens.llm import fingerprints, quality, shared, web_archive
from flocklens.llm.html_text import html_to_text


def repeated_lines(rows, least_words=20):
    """Line numbers per document that lie in a run of lines seen before, from every run of at least ``least_words`` words."""
    seen, found = {}, {}
    for doc_id, lines in rows:
        gone = found[doc_id] = set()
        for a in range(len(lines)):
            words, b = 0, a
            while b < len(lines) and words < least_words:
                words += len(lines[b].split())
                b += 1
            if words >= least_words:
                first, end = seen.setdefault(tuple(lines[a:b]), (doc_id, b))
                if first != doc_id or a >= end:
                    gone.update(range(a, b))
    return found


@pytest.mark.parametrize("html, text", [
    ("", ""), ("<p>a<p>b <b>c</b>", "a\n\nb c"), ("<ul><li>x<li>y</ul>", "- x\n- y"), ("<ol start=3><li>x<li>y</ol>", "3. x\n4. y"),
    ("<table><tr><th>ab<th>c<tr><td>d<td>e</table>", "ab  c\nd   e"), ("a<script>b</script><p style='display:none'>c</p><div hidden>d</div>&amp;", "a&"),
    ("<pre>a\n  b</pre>", "a\n  b"), ("<div>" * 3000 + "deep", "deep"), ("</p>x<br>y", "x\ny"),
    ("<span aria-hidden=true>5 €</span>", "5 €"), ("<div>" * 3000 + "a<script>b</script><p hidden>c</p><ul><li>d<li>e</ul>", "a\n- d\n- e"),
    ("<table><tr><td>" * 2000 + "x", "x"),
])
def test_pages_are_laid_out(html, text):
    assert html_to_text(html) == text


def test_archives_by_version():
    one = b"filedesc://a 0.0.0.0 20260901000000 text/plain 8\n1 0 org\n\n"
    two = b"filedesc://a 0.0.0.0 20260901000000 text/plain 8\n2 0 org\n\n"
    block = b"HTTP/1.1 200 OK\r\n\r\nbody\n\n"
    v1 = one + b"http://x/a b 1.2.3.4 20260901000000 text/html %d\n" % len(block) + block + b"\n"
    v2 = two + b"http://x/ 1.2.3.4 20260901000000 text/html 200 - - 0 f.arc %d\n" % len(block) + block + b"\ncut off 1.1.1.1 1 a 200 - - 0 f 99\nx"
    assert [r[0] for r in web_archive.arc_records(v1)] == ["http://x/a b"]
    assert [(r[0], r[5]) for r in web_archive.arc_records(v2)] == [("http://x/", b"body\n\n")]


def test_archive_round_trip(spark, scratch):
    payloads = [b"\xff\x00\r\n\r\nWARC/1.0" * 20, b"", b"tiny", b"\xff\x00\r\n\r\nWARC/1.0" * 20, b"tiny"]
    rows = [(f"u{k}", "1.1.1.1", "bad" if k == 1 else "20260901120000", "text/html", b"HTTP/1.1 200 OK\r\nN: %d\r\n\r\n" % k, p) for k, p in enumerate(payloads)]
    records = spark.createDataFrame(rows, "url string, ip string, date string, content_type string, http_header binary, payload binary").withColumn("digest", F.sha2("payload", 256))
    web_archive.write_archive(web_archive.to_warc(records, [F.col("url")]), f"{scratch}/warc")
    got = {r.headers["warc-target-uri"]: (r.headers["warc-type"], bytes(r.payload)) for r in web_archive.read_warc(spark, f"{scratch}/warc").collect()}
    assert got == {f"u{k}": ("revisit", b"") if k == 3 else ("response", p) for k, p in enumerate(payloads)}


def test_search_finds_all_within_the_radius(spark):
    rng = random.Random(6)
    base = [rng.getrandbits(128) for _ in range(40)]
    prints = {x for b in base for k in range(6) for x in [b ^ sum(1 << i for i in rng.sample(range(128), k))]}
    table = lambda name, xs: spark.createDataFrame([(x.to_bytes(16, "big"),) for x in xs], f"{name} binary")
    got = {(int.from_bytes(r.query), int.from_bytes(r.print), r.distance) for r in fingerprints.within_radius(table("query", base), table("print", prints)).collect()}
    assert got == {(a, b, (a ^ b).bit_count()) for a in set(base) for b in prints if (a ^ b).bit_count() <= 3}


def test_quality_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scores = quality.quality_scores(docs, quality.fit_on_labels(docs, labels.where("doc_id % 3 != 0")), F.col("source"), F.col("lang"))
    rows = scores.join(labels.where("doc_id % 3 = 0"), "doc_id").collect()
    assert scores.count() == docs.count()
    assert sum(r.keep for r in rows if r.quality and not r.toxic) >= 0.95 * sum(1 for r in rows if r.quality and not r.toxic)
    assert sum(not r.keep for r in rows if not r.quality) >= 0.7 * sum(1 for r in rows if not r.quality)


def test_toxic_documents_are_rejected(spark, data_root):
    """Held-out toxic documents in all languages, from labels enough to learn each language's words."""
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held_out = docs.join(labels.where("doc_id % 4 = 0 and quality = 1"), "doc_id")
    scores = quality.quality_scores(held_out, quality.fit_on_labels(docs, labels.where("doc_id % 4 != 0")), F.col("source"), F.col("lang"))
    kept = {r.toxic: r.kept for r in scores.join(labels, "doc_id").groupBy("toxic").agg(F.avg(F.col("keep").cast("int")).alias("kept")).collect()}
    assert kept[1] <= 0.1 and kept[0] >= 0.98


def test_quality_of_odd_rows(spark, make_docs, odd_texts):
    docs = make_docs([*enumerate(odd_texts), (None, "x"), (3, "word"), (3, "word")])
    labelled = spark.createDataFrame([("fine words here", True, None), ("||| ###", False, False), (None, None, True), ("", False, None)] * 9, "text string, good boolean, toxic boolean")
    model = quality.fit_classifier(labelled)
    for table in (docs, docs.limit(0)):
        rows = quality.quality_scores(table, model, F.col("source"), F.col("lang")).collect()
        assert len(rows) == table.count() and all(0 <= r.posterior <= 1 for r in rows)
    assert quality.fit_classifier(labelled.where("good")) is None
    assert all(r.keep for r in quality.quality_scores(docs, None, F.col("source"), F.col("lang")).collect())
