"""Tokens against the library of the vocabulary, shards and neighbours against brute force, archives by a round trip."""

from __future__ import annotations

import gzip
import hashlib
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken

from cohortlens.llm import archives, byte_pairs
from cohortlens.llm.neighbours import nearest
from cohortlens.llm.sharding import shard_of_groups, shards_by_size
from llm.texts import documents_frame, made_up_documents


def test_tokens(spark):
    path = byte_pairs.vocabulary_path()
    ranks = {token: i for i, token in enumerate(byte_pairs.BytePairs.read(path).tokens)}
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = made_up_documents() + [(2001, "it's 漢字 🎉🎉   \n\n we'll<|endoftext|>\x00"), (2002, "aaa" * 1000)]
    tokens = byte_pairs.encode(documents_frame(spark, rows), path).cache()
    found = {r.doc_id: r.token_ids for r in tokens.collect()}
    assert found == {i: library.encode_ordinary(x or "") for i, x in rows}
    spelled = {r.doc_id: r for r in byte_pairs.spell(tokens, path).collect()}
    assert all(bytes(spelled[i].decoded) == (x or "").encode() for i, x in rows)
    assert all(spelled[i].decimals == " ".join(map(str, found[i])) for i, _ in rows)


def _least_capacity(sizes: list[int], shards: int) -> int:
    """By dynamic programming over where the last shard begins."""
    best = [0] + [10**18] * len(sizes)
    for _ in range(shards):
        best = [0] + [min(max(best[j], sum(sizes[j:i])) for j in range(i + 1)) for i in range(1, len(sizes) + 1)]
    return best[-1]


@pytest.mark.parametrize("seed", range(4))
def test_smallest_capacity(spark, seed):
    rng = random.Random(seed)
    sizes = [rng.choice((1, 5, 30, 200)) for _ in range(25)]
    table = spark.createDataFrame(list(enumerate(sizes)), "part int, size long")
    placed = [r.shard for r in shard_of_groups(table, 4).orderBy("part").collect()]
    assert placed == sorted(placed) and set(placed) <= set(range(4))
    assert max(sum(s for s, p in zip(sizes, placed, strict=True) if p == k) for k in range(4)) == _least_capacity(sizes, 4)


@pytest.mark.parametrize("at", [0, 450, 999])
def test_one_large_part_leaves_the_others_even(spark, at):
    sizes = [500 if i == at else 1 for i in range(1000)]
    totals = Counter()
    for r in shard_of_groups(spark.createDataFrame(list(enumerate(sizes)), "part int, size long"), 10).collect():
        totals[r.shard] += sizes[r.part]
    assert set(totals) == set(range(10))
    assert sorted(totals.values())[-2] <= 1.3 * 999 / 9


def test_shards(spark):
    rows = made_up_documents()
    found = shards_by_size(documents_frame(spark, rows), 5).collect()
    texts, slots, homes = dict(rows), defaultdict(list), defaultdict(set)
    for r in found:
        own = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(own) + 8, zlib.crc32(own))
        slots[r.shard].append(r.slot)
        homes[own].add(r.shard)
    assert len(found) == len(rows) and all(len(x) == 1 for x in homes.values())
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert shards_by_size(documents_frame(spark, []), 5).count() == 0


def test_neighbours(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 24)).astype(np.float32)
    vectors[100:400] = vectors[3]
    rows = [(i, x.tolist()) for i, x in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 24), (5040, [float("nan")] * 24), (5060, [None] * 24), (5080, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in nearest(table, table.filter("vec_id % 20 = 0"), k=20, block_rows=400).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.rank, r.vec_id, r.score))
    assert set(found) == set(range(0, 1500, 20))
    hits, exact = 0, vectors.astype(float)
    for i, own in found.items():
        scores = (exact * exact[i]).sum(axis=1)
        best = [int(x) for x in np.lexsort((np.arange(1500), -scores)) if x != i][:20]
        hits += len(set(best) & {x for _, x, _ in own})
        assert [x for x, _, _ in own] == list(range(1, 21))
        assert own == sorted(own, key=lambda x: (-x[2], x[1]))
        assert all(abs(scores[x] - s) < 1e-12 for _, x, s in own)
    assert hits >= 0.9 * 20 * len(found)
    assert nearest(table.filter("vec_id = 5000"), table).count() == 0


def test_archive(spark, scratch_dir):
    big = "<p>é</p>" * 400
    pages = [(1, "http://a/ b", big), (2, "http://b", big), (3, None, big), (4, "http://c", None), (5, "u", "x"), (6, "u", "x"),
             (7, "u", "\r\n\r\nWARC/1.1\r\n\r\n" * 500)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    path = f"{scratch_dir}/archive"
    archives.write_archive(archives.page_records(table), path)
    read = archives.read_archive(spark, path)
    found = {int(r.record_id.split(":")[-1]): r for r in read.collect()}
    assert len(found) == len(pages)
    for i, _, html in pages:
        own = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(own), hashlib.sha1(own).hexdigest())
        assert found[i].record_type == ("revisit" if i in (1, 2) else "response")
        assert found[i].payload == (None if i in (1, 2) else own)
        assert found[i].refers_to == ("urn:page:3" if i in (1, 2) else None)
    assert Counter(r.record_type for r in read.filter("record_type = 'revisit'").collect()) == {"revisit": 2}
    assert all(r.payload is None for r in archives.read_archive(spark, path, payloads=False).collect())


def test_archive_without_lengths(spark, scratch_dir):
    """Members as other tools write them, without their length in the gzip header."""
    row = {"record_id": "urn:page:1", "record_type": "response", "target_uri": "u", "payload_digest": "00" * 20, "refers_to": None,
           "payload_bytes": 9000, "payload": bytes(random.Random(1).choices(range(256), k=9000))}
    data = gzip.decompress(archives.encode_record(row, "2026-01-01T00:00:00Z"))
    with open(f"{scratch_dir}/a.warc.gz", "wb") as file:
        file.write(gzip.compress(data) * 3)
    found = archives.read_archive(spark, scratch_dir).collect()
    assert [bytes(r.payload) for r in found] == [row["payload"]] * 3


def test_archive_of_other_records(spark, scratch_dir):
    """Made-up records as crawlers write them: only some hold HTTP messages."""
    digest = hashlib.sha1(b"a").hexdigest()
    records = [("warcinfo", "application/warc-fields", "software: x\r\n\r\nformat: y", None, None),
               ("resource", "text/plain", "first\r\n\r\nsecond part", f"sha1:{digest.upper()}", digest),
               ("conversion", "text/plain", "plain é text", "md5:00ff", "md5:00ff"),
               ("request", "application/http; msgtype=request", "GET / HTTP/1.1\r\nHost: a\r\n\r\n", "sha1:odd", "sha1:odd"),
               ("response", "application/http; msgtype=response", "HTTP/1.1 200 OK\r\nContent-Length: 900\r\n\r\nbody", None, None),
               ("metadata", None, "", None, None)]
    with open(f"{scratch_dir}/a.warc.gz", "wb") as file:
        for kind, content, block, written, _ in records:
            fields = {"WARC-Type": kind, "Content-Type": content, "WARC-Payload-Digest": written, "Content-Length": len(block.encode())}
            head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
            file.write(gzip.compress(f"WARC/1.0\r\n{head}\r\n{block}\r\n\r\n".encode()))
    found = archives.read_archive(spark, scratch_dir).collect()
    payloads = [block.partition("\r\n\r\n")[2] if "http" in (content or "") else block for _, content, block, _, _ in records]
    assert [(r.record_type, r.payload_digest, r.payload_bytes, bytes(r.payload).decode()) for r in found] == [
        (kind, digest, len(own.encode()), own) for (kind, _, _, _, digest), own in zip(records, payloads, strict=True)]
