import numpy as np
import pyarrow as pa

from curbcast.llm import shared_zones as zoning
from curbcast.llm.compact_windows import PassageMatchConfig
from curbcast.llm.expressions import select_id_and_text
from tests.llm.corpus import documents, replace_words, generate_words


def test_zones_cover_passages_and_sources_but_exclude_short_phrases(spark, monkeypatch):
    passage = generate_words(0, 100)
    phrase = generate_words(1, 30)
    parts = [
        passage,
        phrase,
        phrase,
        *[passage] * 20,
        replace_words(passage, [50]),
        phrase,
    ]
    texts = [[f"in{n}", *part, f"out{n}"] for n, part in enumerate(parts)]
    monkeypatch.setattr(zoning, "BUCKET_BYTES", 1000)
    docs = select_id_and_text(documents(spark, [*texts, None])).repartition(3)
    zones = zoning.find_shared_zones(docs, PassageMatchConfig()).collect()
    full_span = [[1, 101]]
    expected = {0: ([], full_span), 23: (full_span, [])} | dict.fromkeys(
        range(3, 23), (full_span, full_span)
    )
    assert {row.doc_id: (row.borrowed, row.lent) for row in zones} == expected


def test_compressed_size_stays_small_with_many_buckets():
    rng = np.random.default_rng(0)
    ids = np.arange(2**40, 2**40 + 500).repeat(300)
    marks = np.tile(np.arange(300) << 2, 500)
    hashes, bucket_ids = (
        rng.integers([2**32, 1000], size=(len(ids), 2)).astype(np.uint32).T
    )
    packed_buckets = zoning._pack_buckets(
        bucket_ids, ids=ids, marks=marks.astype(np.uint32), hashes=hashes
    )
    payloads = (
        row["ids"] + row["marks"] + row["hashes"] for row in packed_buckets.to_pylist()
    )
    assert sum(len(pa.compress(payload, "lz4_raw")) for payload in payloads) < 8 * len(
        ids
    )


def test_int64_ids_round_trip_through_packed_buckets():
    ids = np.array([2**63 - 1, -(2**63), 5, 5, -1, 0])
    bucket_ids = np.array([0, 0, 0, 3, 3, 7])
    assert list(
        zoning._unpack_ids(pa.table(zoning._pack_buckets(bucket_ids, ids=ids)))
    ) == list(ids)
