"""Archives read back what was written, and repeated bodies are stored once."""

import hashlib
import random

from riskflow.llm.warc import read_archives, write_archives

PAGES = "page_id bigint, url string, html string"


def test_round_trip_with_revisits(spark):
    # Made-up pages: equal long bodies, equal short ones, odd addresses.
    rows = [(i, f"http://e.example/{i}", "<p>é</p>" * 200 if i % 3 == 0 else f"page {i} " * (i * 9)) for i in range(60)]
    rows += [(100, None, None), (101, "http://a\r\nX: y", ""), (102, "u", "\r\n\r\nWARC/1.1"), (102, "u", "again"), (None, "n", "<p>é</p>" * 200)]
    df = spark.createDataFrame(rows, PAGES).repartition(4)
    folder, manifest = write_archives(df, shard_bytes=20_000, file_bytes=2_000)
    got = read_archives(folder, manifest).collect()
    assert manifest.count() > 3 and len(got) == len(rows)
    texts = sorted((r[0] is None, r[0] or 0, r[2] or "") for r in rows)
    by_id = {r.page_id: r for r in got}
    shown = sorted((r.page_id is None, r.page_id or 0, (r.payload if r.refers_to is None else by_id[r.refers_to].payload).decode()) for r in got)
    assert shown == texts
    for r in got:
        whole = (r.payload if r.refers_to is None else by_id[r.refers_to].payload)
        assert (r.payload_bytes, r.payload_digest) == (len(whole), hashlib.sha1(whole).hexdigest())
        revisit = r.page_id is not None and r.page_id < 57 and r.page_id % 3 == 0
        assert (r.record_type, r.refers_to) == (("revisit", 57) if revisit else ("response", None))
    again, second = write_archives(df.repartition(7), shard_bytes=20_000, file_bytes=2_000)
    assert sorted(second.collect()) == sorted(manifest.collect())


def test_shards_are_even_however_ids_are_spread(spark):
    # Made-up pages of random letters, so that they hardly compress; one id lies far away.
    rng = random.Random(1)
    page = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=5000))
    rows = [(i if i < 199 else 10**15, "u", page()) for i in range(200)]
    _, manifest = write_archives(spark.createDataFrame(rows, PAGES).repartition(3), shard_bytes=100_000, file_bytes=20_000)
    shards = {}
    for r in manifest.collect():
        shards.setdefault(r.file.split("-")[1], []).append((r.bytes, r.records))
    assert len(shards) == 11
    pages = [sum(records - 1 for _, records in files) for files in shards.values()]
    assert sum(pages) == 200 and max(pages) <= 19
    assert all(20_000 <= size < 25_000 for files in shards.values() for size, _ in sorted(files)[1:])


def test_empty_table(spark):
    folder, manifest = write_archives(spark.createDataFrame([], PAGES))
    assert manifest.count() == 0 and read_archives(folder, manifest).count() == 0
