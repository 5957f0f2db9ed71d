"""Detect exact and near-duplicate passages across documents using compact windows.

For each of a few hash functions, the Cartesian tree of a text's shingle hashes groups all its long
subsequences into a few windows, each with one min-hash (Peng, Wang and Deng, 2023). Windows are
joined on min-hash to the earliest document containing it. Where the intervals of enough hashes
overlap, both candidate spans are extracted from their texts and aligned.

The number of comparisons is therefore linear, not quadratic, in the number of documents sharing a
passage. However, the earliest occurrence of a min-hash may be a chance match that hides the true
source. Windows not covered by any passage are therefore compared exhaustively, which finds every
exact repeat. Any that remain are compared with all earlier documents containing their min-hash, in
tiles of bounded size. Only text within the zones from ``find_shared_zones`` is compared, since no
other text can be a passage or a source.

Excerpts overlap, and can total several times the corpus size when duplication is high. They are
therefore extracted and compared in passes (waves), with only one pass on disk at a time.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbcast.llm import batches as arrays
from curbcast.llm.compact_windows import (
    PassageMatchConfig,
    build_compact_windows,
    merge_matched_intervals,
    pack_window,
    unpack_window,
    extend_and_verify_seeds,
)
from curbcast.llm.expressions import select_id_and_text
from curbcast.llm.postings import Postings
from curbcast.llm.shared_zones import (
    in_zone,
    passage_shingles,
    find_shared_zones,
    total_text_bytes,
)
from curbcast.llm.tables import (
    prepare_join_side,
    materialize_and_clean_up,
    save,
    save_narrow,
)
from curbcast.llm.words import Words, mix64, permutation_multipliers
from curbcast.operators.joins import task_count
from curbcast.sources.scratch import create_scratch_folder, scratch_scope

PASSAGES = (
    "doc_id BIGINT, start_word BIGINT, end_word BIGINT, "
    "source_id BIGINT, source_start_word BIGINT, similarity DOUBLE"
)
_WINDOWS = "key BIGINT, salt BIGINT, doc_id BIGINT, window BIGINT"
_STRETCHES = (
    "doc_id BIGINT, source_id BIGINT, start BIGINT, stop BIGINT, "
    "source_start BIGINT, source_stop BIGINT, seeds ARRAY<BIGINT>"
)
_EXCERPTS = "doc_id BIGINT, request BIGINT, start BIGINT, excerpt BINARY"
_SHARD_BYTES = 2**23

# Approximate number of excerpt shingles extracted from each replica of a text.
EXCERPT_SHINGLES = 2**18

# Approximate number of excerpts on each side (query and source) of a tile.
TILE_EXCERPTS = 1024

# Tiles are processed in passes, each writing about this many copies of the excerpts to disk.
WAVE_COPIES = 2

# Each pass has a budget of one excerpt shingle (about 16 bytes of intermediate disk space) per
# this many bytes of corpus. The minimum budget is about a gigabyte, regardless of corpus size.
BYTES_PER_WAVE_SHINGLE = 64
LEAST_WAVE_SHINGLES = 2**26

# Windows in the same bucket of this many shingles share an excerpt.
_CELL_SHINGLES = 512

Batches = Iterator[pa.RecordBatch]


def find_repeated_passages(
    docs: DataFrame, rule: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Return one row per passage that duplicates a passage in a document with a smaller id.

    Positions are zero-based word offsets with exclusive ends. Passages from different sources may
    overlap. Matching ignores ASCII case and whitespace. Repeats within a document or between rows
    with the same id are not reported. Rows with a null text or id produce no passages, and other
    columns are ignored.
    """
    spark = docs.sparkSession
    corpus = select_id_and_text(docs).filter("doc_id IS NOT NULL")

    def find_passages() -> DataFrame:
        corpus_bytes = total_text_bytes(corpus)
        budget = max(corpus_bytes // BYTES_PER_WAVE_SHINGLE, LEAST_WAVE_SHINGLES)
        zones = find_shared_zones(corpus, rule, corpus_bytes)
        texts = save(
            corpus.join(
                prepare_join_side(zones.select("doc_id")), "doc_id", "left_semi"
            )
        )
        windows = _find_shared_windows(texts, rule)
        aligned, uncovered = _align_with_earliest(texts, zones, windows, rule, budget)
        find_exact = partial(
            _find_missed_exact_repeats,
            texts,
            zones,
            windows,
            uncovered,
            aligned,
            rule,
            budget,
        )
        known = aligned.union(materialize_and_clean_up(spark, find_exact))
        candidates = materialize_and_clean_up(
            spark,
            partial(_find_candidate_excerpts, zones, windows, uncovered, known, rule),
        )
        return known.union(_find_missed_near_repeats(texts, candidates, rule, budget))

    return materialize_and_clean_up(spark, find_passages)


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the given passages from ``text``, preserving all rows and columns.

    Whitespace following a passage is also removed. Other texts, including nulls, are unchanged.
    """
    spans = F.collect_list(F.array("start_word", "end_word")).alias("spans")
    doc_spans = prepare_join_side(
        passages.groupBy("doc_id").agg(spans), 48 * F.size("spans")
    )
    affected_text = F.when(doc_spans["spans"].isNotNull(), docs["text"])
    text = F.coalesce(
        F.arrow_udf(_remove_spans, "string")(affected_text, doc_spans["spans"]),
        docs["text"],
    )
    joined = docs.join(doc_spans, docs["doc_id"] == doc_spans["doc_id"], "left")
    return joined.withColumn("text", text).drop(doc_spans["doc_id"], doc_spans["spans"])


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned = [None] * len(texts)
    for row, row_spans in enumerate(spans.to_pylist()):
        if row_spans and texts[row].is_valid:
            words = Words(texts.take([row]))
            starts = np.append(words.starts, len(words.data))
            keep_mask = np.ones(len(words.data), bool)
            for start, stop in starts.take(row_spans, mode="clip"):
                keep_mask[start:stop] = False
            cleaned[row] = words.data[keep_mask].tobytes().decode(errors="replace")
    return pa.array(cleaned, pa.string())


def _find_shared_windows(texts: DataFrame, rule: PassageMatchConfig) -> DataFrame:
    """Return the windows whose min-hash occurs more than once.

    Two windows per min-hash and shard suffice to detect a repeat; the rest are salted to limit skew.
    """

    def emit_salted_windows(batches: Batches) -> Batches:
        for shard in arrays.group_into_shards(batches, _SHARD_BYTES):
            parts = [
                part for batch in shard for part in _compute_batch_windows(batch, rule)
            ]
            key, *rest = np.concatenate(parts, axis=1)
            order, salt = np.argsort(key), np.empty_like(key)
            salt[order] = (
                arrays.positions_in_runs(arrays.mark_run_starts(key[order])) // 2
            )
            yield pa.record_batch(
                [key, salt, *rest], ["key", "salt", "doc_id", "window"]
            )

    occurrences = F.count("*").over(Window.partitionBy("key", "salt"))
    windows = texts.mapInArrow(emit_salted_windows, _WINDOWS).withColumn(
        "copies", occurrences
    )
    return save(windows.filter("copies > 1 OR salt > 0").drop("copies", "salt"))


def _compute_batch_windows(
    batch: pa.RecordBatch, rule: PassageMatchConfig
) -> Iterator[np.ndarray]:
    """Yield keys, doc ids and packed windows per hash function. Only the first has odd keys."""
    shingles, offsets = passage_shingles(batch["text"], rule)
    for hash_idx, multiplier in enumerate(permutation_multipliers(rule.hashes)):
        hashes = shingles * multiplier
        text_idx, start, centre, stop = build_compact_windows(
            hashes, offsets, rule.span
        )
        key = hashes[offsets[text_idx] + centre].view(np.int64) << 1 | (hash_idx == 0)
        window = pack_window(start, centre, stop, rule.span)
        yield np.stack([key, batch["doc_id"].to_numpy()[text_idx], window])


def _pair_with_earliest(rows: DataFrame, position_col: str) -> DataFrame:
    """Join each row to the earliest row with the same ``key``, excluding same-document pairs."""
    earliest = F.min(F.struct("doc_id", position_col)).alias("source")
    sources = rows.groupBy("key").agg(earliest, F.max("doc_id").alias("last_id"))
    sources = sources.filter("source.doc_id < last_id").selectExpr(
        "key",
        "source.doc_id AS source_id",
        f"source.{position_col} AS source_{position_col}",
    )
    return rows.join(save_narrow(sources), "key").filter("source_id < doc_id")


def _run_in_passes(
    requests: DataFrame, key: str, room: int, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``step`` to saved requests in passes of about ``room`` shingles and save the results.

    Requests are hash-partitioned by ``key``. Intermediate tables are deleted after each pass.
    """
    total_shingles = requests.agg(F.sum(F.col("stop") - F.col("start"))).first()[0] or 1
    num_passes = math.ceil(total_shingles / room)
    pass_id = F.pmod(F.xxhash64(key), F.lit(num_passes))
    steps = (partial(step, requests.filter(pass_id == i)) for i in range(num_passes))
    return reduce(
        DataFrame.union,
        (
            materialize_and_clean_up(requests.sparkSession, run_pass)
            for run_pass in steps
        ),
    )


def _align_with_earliest(
    texts: DataFrame,
    zones: DataFrame,
    windows: DataFrame,
    rule: PassageMatchConfig,
    room: int,
) -> tuple[DataFrame, DataFrame]:
    """Align with each min-hash's earliest document; return the passages and uncovered windows."""
    folders = [
        create_scratch_folder(texts.sparkSession, label)
        for label in ("aligned", "left")
    ]
    with scratch_scope():
        matches = save(_pair_with_earliest(windows, "window"))
        candidates = _build_candidate_spans(matches, zones, rule)
        verify = partial(_verify_candidate_spans, texts, rule=rule)
        # Halve the budget because each candidate span also needs an excerpt of its source.
        aligned = save(
            _run_in_passes(candidates, "source_id", room // 2, verify), folders[0]
        )
        matched_windows = _with_window_extents(matches.drop("source_window"), rule)
        return aligned, save_narrow(
            _filter_uncovered(matched_windows, aligned), folders[1]
        )


def _build_candidate_spans(
    matches: DataFrame, zones: DataFrame, rule: PassageMatchConfig
) -> DataFrame:
    def merge_intervals(batches: Batches) -> Batches:
        for batch in arrays.rebatch_by_key(batches, "doc_id"):
            yield merge_matched_intervals(batch, rule)

    by_document = matches.drop("key").repartition(
        task_count(matches.sparkSession), "doc_id"
    )
    candidates = by_document.sortWithinPartitions("doc_id").mapInArrow(
        merge_intervals, _STRETCHES
    )
    candidates = candidates.join(zones, "doc_id").filter(in_zone("borrowed", rule))
    candidates = candidates.drop("borrowed", "lent")
    return save_narrow(
        candidates.withColumn("stretch", F.monotonically_increasing_id())
    )


def _with_requests(texts: DataFrame, requests: DataFrame) -> DataFrame:
    """Join texts to their excerpt requests, replicating heavily requested texts to limit skew."""
    num_replicas = F.ceil(
        F.sum(F.col("stop") - F.col("start")) / EXCERPT_SHINGLES
    ).alias("copies")
    replica_counts = prepare_join_side(requests.groupBy("doc_id").agg(num_replicas))
    grouped_requests = (
        requests.join(replica_counts, "doc_id")
        .groupBy(
            "doc_id", F.pmod(F.xxhash64("request", "start"), "copies").alias("copy")
        )
        .agg(
            F.collect_list(F.struct("doc_id", "request", "start", "stop")).alias(
                "wanted"
            )
        )
    )
    replica_id = F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    return (
        texts.join(replica_counts, "doc_id")
        .withColumn("copy", replica_id)
        .join(grouped_requests, ["doc_id", "copy"])
    )


def _extract_excerpts(rule: PassageMatchConfig, batches: Batches) -> Batches:
    """Emit one row per request, with the requested shingles in ``excerpt``."""
    for batch in arrays.split_text_batches(batches):
        shingles, offsets = passage_shingles(batch["text"], rule)
        requests = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
        text_idx = np.repeat(np.arange(len(batch)), batch["wanted"].value_lengths())
        start, stop = (
            np.minimum(
                offsets[text_idx] + requests[bound].to_numpy(), offsets[text_idx + 1]
            )
            for bound in ("start", "stop")
        )
        for chunk in arrays.cuts(stop - start, EXCERPT_SHINGLES):
            sizes = stop[chunk] - start[chunk]
            excerpts = shingles[arrays.concat_ranges(start[chunk], sizes)].astype(
                np.uint32
            )
            excerpts = arrays.to_binary_array(excerpts, arrays.sizes_to_offsets(sizes))
            yield requests[chunk].drop_columns("stop").append_column(
                "excerpt", excerpts
            )


def _verify_candidate_spans(
    texts: DataFrame, stretches: DataFrame, rule: PassageMatchConfig
) -> DataFrame:
    def align_pair(row: dict) -> Iterator[dict]:
        query, source = (
            np.frombuffer(row[side], np.uint32) for side in ("own", "source")
        )
        offset = row["start"]
        source_offset = row["source_start"]
        seeds = [
            ((seed >> 32) - offset, (seed & 0xFFFFFFFF) - source_offset)
            for seed in row["seeds"]
        ]
        for start, stop, source_start, similarity in extend_and_verify_seeds(
            query, source, seeds, rule
        ):
            yield {
                "doc_id": row["doc_id"],
                "start_word": offset + start,
                "end_word": offset + stop + rule.shingle_words - 1,
                "source_id": row["source_id"],
                "source_start_word": source_offset + source_start,
                "similarity": similarity,
            }

    def align_batches(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in arrays.compute_text_slices(batch["own"]):
                if passages := [
                    passage
                    for row in batch[chunk].to_pylist()
                    for passage in align_pair(row)
                ]:
                    yield pa.RecordBatch.from_pylist(passages)

    requests = stretches.selectExpr(
        "doc_id", "2 * stretch AS request", "start", "stop"
    ).union(
        stretches.selectExpr(
            "source_id", "2 * stretch + 1", "source_start", "source_stop"
        )
    )
    sides = (
        F.max(F.when(F.col("request") % 2 == side, F.col("excerpt"))) for side in (0, 1)
    )
    excerpts = _with_requests(texts, requests).mapInArrow(
        partial(_extract_excerpts, rule), _EXCERPTS
    )
    pairs = excerpts.groupBy(F.shiftright("request", 1)).agg(*sides)
    pairs = pairs.toDF("stretch", "own", "source")
    return stretches.join(pairs, "stretch").mapInArrow(align_batches, PASSAGES)


def _with_window_extents(windows: DataFrame, rule: PassageMatchConfig) -> DataFrame:
    """Add the word range and end shingle offset of each window's minimum-length subsequences."""
    centre = F.shiftright("window", 32)
    window = F.col("window")
    first = centre - F.shiftright(window, 16) % 2**16
    last = centre - window % 2**16
    extents = {
        "start_word": first,
        "end_word": last + rule.min_words,
        "stop": last + rule.span,
    }
    return windows.withColumns(extents)


def _find_missed_exact_repeats(
    texts: DataFrame,
    zones: DataFrame,
    windows: DataFrame,
    left: DataFrame,
    known: DataFrame,
    rule: PassageMatchConfig,
    room: int,
) -> DataFrame:
    """Find exact repeats that are not covered by the known passages.

    Equal subsequences lie in windows with the same min-hash, so one hash function finds them all.
    """

    def hash_subsequences(batches: Batches) -> Batches:
        for batch in _extract_excerpts(rule, batches):
            data, bounds = arrays.flatten_bytes(batch["excerpt"])
            prefix_sums = np.append(
                np.uint64(0), np.cumsum(mix64(data.view(np.uint32)))
            ).view(np.int64)
            counts = np.maximum(np.diff(bounds // 4) - rule.span + 1, 0)
            positions = arrays.concat_ranges(bounds[:-1] // 4, counts)
            yield pa.record_batch(
                {
                    "key": prefix_sums[positions + rule.span] - prefix_sums[positions],
                    "doc_id": np.repeat(batch["doc_id"], counts),
                    "start_word": arrays.concat_ranges(
                        batch["start"].to_numpy(), counts
                    ),
                }
            )

    def find_uncovered_repeats(requests: DataFrame) -> DataFrame:
        schema = "key BIGINT, doc_id BIGINT, start_word BIGINT"
        hashed = save(
            _with_requests(texts, requests).mapInArrow(hash_subsequences, schema)
        )
        repeats = _pair_with_earliest(hashed, "start_word")
        return _filter_uncovered(
            repeats.withColumn("end_word", start + rule.min_words), known
        )

    start = F.col("start_word")
    uncovered_keys = save_narrow(left.filter("key % 2 != 0").select("key").distinct())
    candidates = _with_window_extents(windows.filter("key % 2 != 0"), rule).join(
        uncovered_keys, "key", "left_semi"
    )
    requests = save_narrow(
        candidates.selectExpr(
            "key", "doc_id", "0L AS request", "start_word AS start", "stop"
        )
        .join(zones, "doc_id")
        .filter(in_zone("borrowed", rule) | in_zone("lent", rule))
        .drop("borrowed", "lent")
    )
    run_id = start - F.dense_rank().over(Window.partitionBy("doc_id").orderBy(start))
    return (
        _run_in_passes(requests, "key", room, find_uncovered_repeats)
        .withColumns({"run": run_id, "shift": F.col("source_start_word") - start})
        .groupBy("doc_id", "source_id", "shift", "run")
        .agg(F.min("start_word").alias("first"), F.max("end_word").alias("end"))
        .selectExpr("doc_id", "first", "end", "source_id", "first + shift", "1D")
    )


def _find_candidate_excerpts(
    zones: DataFrame,
    windows: DataFrame,
    left: DataFrame,
    known: DataFrame,
    rule: PassageMatchConfig,
) -> DataFrame:
    """Find query (``seeks``) and source (``offers``) excerpts around uncovered windows' min-hashes.

    Candidates are grouped by ``hub``, the earliest document containing their min-hash. The windows
    of a passage usually have the same hub, so they can share one excerpt.
    """
    query_windows = save_narrow(_find_query_windows(zones, left, known, rule))
    hubs = (
        query_windows.groupBy("key", F.col("source_id").alias("hub"))
        .agg(F.max("doc_id").alias("last_id"))
        .join(
            query_windows.filter("may_gain").selectExpr("source_id AS hub").distinct(),
            "hub",
        )
    )
    centre = F.shiftright("window", 32)
    margin = 2 * rule.span
    return (
        windows.join(prepare_join_side(hubs), "key")
        .filter("doc_id <= last_id")
        .join(query_windows, ["key", "doc_id", "window"], "left")
        .repartition("doc_id")
        .groupBy("hub", "doc_id", F.floor(centre / _CELL_SHINGLES).alias("cell"))
        .agg(
            F.greatest(F.min(centre) - margin, F.lit(0)).alias("start"),
            (F.max(centre) + margin).alias("stop"),
            F.sort_array(F.collect_list(F.array("key", centre))).alias("centres"),
            F.expr(
                "collect_list(IF(spans IS NOT NULL, array(key, window), NULL)) AS windows"
            ),
            F.array_distinct(F.flatten(F.collect_list("spans"))).alias("spans"),
            (F.count_if("may_gain") > 0).alias("seeks"),
        )
        .join(zones.select("doc_id", "lent"), "doc_id")
        .withColumn("offers", in_zone("lent", rule))
        .filter("seeks OR offers")
        .drop("cell", "lent")
        .withColumn("request", F.monotonically_increasing_id())
    )


def _build_query_and_source_excerpts(
    texts: DataFrame, holders: DataFrame, rule: PassageMatchConfig
) -> DataFrame:
    """Return one row per excerpt and role, deduplicating sources to the earliest document."""
    excerpts = _with_requests(texts, holders).mapInArrow(
        partial(_extract_excerpts, rule), _EXCERPTS
    )
    roles = F.expr(
        "explode(array_compact(array(IF(seeks, true, NULL), IF(offers, false, NULL))))"
    )
    is_query = F.col("seeks")
    role_columns = {
        "seeker_id": F.when(is_query, F.col("doc_id")),
        "windows": F.when(is_query, F.col("windows")),
        "spans": F.when(is_query, F.col("spans")),
        "centres": F.when(~is_query, F.col("centres")),
    }
    return (
        holders.join(excerpts.select("request", "excerpt"), "request")
        .withColumn("seeks", roles)
        .withColumns(role_columns)
        .groupBy("hub", "seeks", "start", "excerpt", *role_columns)
        .agg(F.min("doc_id").alias("doc_id"))
        .drop("seeker_id")
    )


def _find_missed_near_repeats(
    texts: DataFrame, holders: DataFrame, rule: PassageMatchConfig, room: int
) -> DataFrame:
    """Find passages by aligning uncovered windows with earlier documents sharing their min-hash."""
    passages = _run_in_passes(
        holders, "hub", room, partial(_align_in_tiles, texts, rule=rule)
    )
    # Deduplicate, since many windows produce the same passage or parts of it.
    sort_keys = (
        "start_word",
        F.desc("end_word"),
        "source_id",
        "source_start_word",
        "similarity",
    )
    preceding_rows = (
        Window.partitionBy("doc_id")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    passages = passages.withColumn(
        "reach", F.zeroifnull(F.max("end_word").over(preceding_rows))
    )
    return passages.filter("end_word > reach").drop("reach")


def _align_in_tiles(
    texts: DataFrame, holders: DataFrame, rule: PassageMatchConfig
) -> DataFrame:
    def align_batches(batches: Batches) -> Batches:
        for batch in arrays.rebatch_by_key(batches, "hub", "tile"):
            tiles = groupby(batch.to_pylist(), itemgetter("hub", "tile"))
            if passages := [
                passage for _, rows in tiles for passage in _tile_passages(rows, rule)
            ]:
                yield pa.RecordBatch.from_pylist(passages)

    excerpts = save(_build_query_and_source_excerpts(texts, holders, rule))
    grids = prepare_join_side(
        excerpts.groupBy("hub")
        .agg(
            F.count_if("seeks").alias("seekers"),
            F.count_if(~F.col("seeks")).alias("sources"),
        )
        .filter("seekers > 0 AND sources > 0")
        .withColumn("height", F.ceil(F.col("seekers") / TILE_EXCERPTS))
        .withColumn("width", F.ceil(F.col("sources") / TILE_EXCERPTS))
    )
    replication_factor = F.expr(
        "sum(seekers * width + sources * height) / sum(seekers + sources)"
    )
    num_passes = math.ceil(
        (grids.agg(replication_factor).first()[0] or 1) / WAVE_COPIES
    )
    # Tile i * width + j pairs query block i with source block j.
    tiles_sql = """explode(IF(seeks,
        sequence(block * width, (block + 1) * width - 1),
        sequence(block, height * width - 1, width)))"""
    tiled_excerpts = (
        excerpts.join(grids, "hub")
        .withColumn(
            "block", F.expr("pmod(xxhash64(doc_id, start), IF(seeks, height, width))")
        )
        .select(*excerpts.columns, F.expr(tiles_sql).alias("tile"))
    )

    def run_pass(pass_id: int) -> DataFrame:
        return save_narrow(
            tiled_excerpts.filter(
                F.pmod(F.xxhash64("hub", "tile"), F.lit(num_passes)) == pass_id
            )
            .repartition(task_count(texts.sparkSession), "hub", "tile")
            .sortWithinPartitions("hub", "tile", "doc_id", "start")
            .mapInArrow(align_batches, PASSAGES)
        )

    return reduce(DataFrame.union, map(run_pass, range(num_passes)))


def _find_query_windows(
    zones: DataFrame, left: DataFrame, known: DataFrame, rule: PassageMatchConfig
) -> DataFrame:
    """Return windows that may still belong to a passage, with the known ``spans`` they overlap.

    ``may_gain`` is true if the window has a word in a ``borrowed`` zone that no span covers.
    """
    spans = known.groupBy("doc_id").agg(
        F.expr("collect_set(array(start_word, end_word)) AS spans")
    )
    # A gap runs from the start of a zone or the end of a span to the next span or the zone's end.
    gaps_sql = """flatten(transform(borrowed, z -> transform(
        filter(array_union(transform(spans, s -> s[1]), array(z[0])),
            w -> z[0] <= w AND w < z[1] AND NOT exists(spans, s -> s[0] <= w AND w < s[1])),
        w -> array(w, least(z[1], array_min(transform(spans, s -> IF(s[0] > w, s[0], NULL))))))))"""
    docs_with_gaps = save_narrow(
        zones.filter("size(borrowed) > 0")
        .join(spans, "doc_id", "left")
        .withColumn("spans", F.expr("ifnull(spans, array())"))
        .selectExpr("doc_id", "spans", f"{gaps_sql} AS gaps")
    ).filter("size(gaps) > 0")
    left = left.join(docs_with_gaps, "doc_id", "left_semi")
    if rule.min_hashes > 1:
        # Multiple hashes match a subsequence only if it starts in each of their windows' intervals.
        window_spec = Window.partitionBy("doc_id").orderBy("start_word")
        last_start = F.col("stop") - rule.span
        preceding_max = F.max(last_start).over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        overlaps = (preceding_max >= F.col("start_word")) | (
            F.lead("start_word").over(window_spec) <= last_start
        )
        left = left.withColumn("overlapping", overlaps).filter("overlapping")
    overlap_sql = "s -> s[0] < end_word AND start_word < s[1]"
    return (
        left.join(docs_with_gaps, "doc_id")
        .filter("NOT exists(spans, s -> s[0] <= start_word AND end_word <= s[1])")
        .withColumn("spans", F.expr(f"filter(spans, {overlap_sql})"))
        .withColumn("may_gain", F.expr(f"exists(gaps, {overlap_sql})"))
        .select("key", "doc_id", "window", "source_id", "spans", "may_gain")
    )


def _tile_passages(rows: Iterable[dict], rule: PassageMatchConfig) -> Iterator[dict]:
    """Align each query in a tile with earlier sources. Rows must be sorted by ``doc_id``."""
    rows = [
        row | {"shingles": np.frombuffer(row["excerpt"], np.uint32)} for row in rows
    ]
    if not (sources := [row for row in rows if not row["seeks"]]):
        return
    postings = Postings([row["shingles"] for row in sources], rule)
    source_ids = [row["doc_id"] for row in sources]
    for row in rows:
        if row["seeks"] and (num_earlier := bisect_left(source_ids, row["doc_id"])):
            yield from _find_covering_passages(
                row, sources[:num_earlier], postings, rule
            )


def _find_covering_passages(
    row: dict, sources: list[dict], postings: Postings, rule: PassageMatchConfig
) -> Iterator[dict]:
    """Yield passages that cover the remaining words of an excerpt's query windows.

    A source sharing one of their min-hashes is skipped only if it has too few matching shingles to
    cover any remaining word.
    """
    query = row["shingles"]
    offset = row["start"]
    centres = defaultdict(list)
    uncovered = np.zeros(len(query) + rule.shingle_words - 1, bool)
    for key, window in row["windows"]:
        centre, first, last = (pos - offset for pos in unpack_window(window))
        centres[key].append(centre)
        uncovered[first : last + rule.min_words] = True
    for start, stop in row["spans"]:
        uncovered[max(start - offset, 0) : stop - offset] = False
    for source_idx in postings.possible_sources(
        query, chain(*centres.values()), uncovered, len(sources)
    ):
        source = sources[source_idx]
        seeds = sorted(
            (pos, source_pos - source["start"])
            for key, source_pos in source["centres"]
            for pos in centres[key]
        )
        for start, stop, pos, similarity in extend_and_verify_seeds(
            query, source["shingles"], seeds, rule
        ):
            end = stop + rule.shingle_words - 1
            if uncovered[start:end].any():
                uncovered[start:end] = False
                yield {
                    "doc_id": row["doc_id"],
                    "start_word": offset + start,
                    "end_word": offset + end,
                    "source_id": source["doc_id"],
                    "source_start_word": source["start"] + pos,
                    "similarity": similarity,
                }


def _filter_uncovered(rows: DataFrame, passages: DataFrame) -> DataFrame:
    """Return the rows whose word range is not fully contained in any single passage."""
    covered_spans = passages.selectExpr("doc_id", "start_word", "end_word AS reach")
    window_spec = Window.partitionBy("doc_id").orderBy("start_word")
    combined = rows.unionByName(covered_spans, allowMissingColumns=True)
    combined = combined.withColumn(
        "reach", F.zeroifnull(F.max("reach").over(window_spec))
    )
    return combined.filter("end_word > reach").drop("reach")
