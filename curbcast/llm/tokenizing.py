"""Tokenize whole texts, encoding each distinct word only once per shard."""

import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

from curbcast.llm import batches as arrays
from curbcast.llm.word_pattern import SPLIT_PATTERN

# Larger shards use more memory but re-encode fewer words.
SHARD_BYTES = 12 * 2**20

# Token ids, the token count per word, and each token's start and end offsets within its word.
WordTokens = tuple[Iterable[int], Iterable[int], Iterable[int]]
Shards = Iterable[list[pa.RecordBatch]]

_PROBE_TEXT = "It's  a probe,\n\nof 12 345 naïve 語 words. \t (The end) "
_CHUNK_BYTES_PER_CALL = 2**14


def vocabulary_path(name: str) -> Path:
    """Return the path of a file in the folder set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(os.environ["TOKENIZER_DIR"]) / name


class ChunkedBatch(NamedTuple):
    """A batch of dictionary-encoded chunks, where text i is ``codes[offsets[i]:offsets[i + 1]]``."""

    batch: pa.RecordBatch
    codes: np.ndarray
    offsets: np.ndarray

    def expand(self, token_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the texts' indices into the distinct chunks' tokens, and each text's offset."""
        starts = token_offsets[self.codes]
        sizes = token_offsets[self.codes + 1] - starts
        return (
            arrays.concat_ranges(starts, sizes),
            arrays.sizes_to_offsets(sizes)[self.offsets],
        )


def split_into_distinct_chunks(
    shard: list[pa.RecordBatch],
) -> tuple[pa.Array, list[ChunkedBatch]]:
    """Split texts into deduplicated chunks at boundaries no token crosses: between a visible ASCII
    character and a space, and between a lowercase letter and a comma, full stop or newline.
    """
    chunks, offsets = [], []
    for batch in shard:
        data, bounds = arrays.flatten_bytes(batch["text"])
        is_boundary = np.zeros(len(data) + 1, bool)
        left, right = data[:-1], data[1:]
        is_delimiter = (right == ord(",")) | (right == ord(".")) | (right == ord("\n"))
        is_boundary[1:-1] = (left > ord(" ")) & (left <= ord("~")) & (right == ord(" "))
        is_boundary[1:-1] |= (left >= ord("a")) & (left <= ord("z")) & is_delimiter
        is_boundary[bounds] = True
        starts = np.flatnonzero(is_boundary)
        chunks.append(arrays.to_binary_array(data, starts))
        offsets.append(np.searchsorted(starts, bounds))
    encoded = pc.dictionary_encode(pa.concat_arrays(chunks))
    codes = np.split(
        encoded.indices.to_numpy(), np.cumsum([len(part) for part in chunks])
    )
    pa.default_memory_pool().release_unused()
    return encoded.dictionary.cast(pa.string()), list(
        map(ChunkedBatch, shard, codes, offsets)
    )


class EncodedBatch(NamedTuple):
    """A tokenized batch, where the tokens of text i start at ``offsets[i]``.

    ``spans`` holds token starts and ends as code point offsets into the batch's concatenated texts.
    """

    batch: pa.RecordBatch
    ids: np.ndarray
    offsets: np.ndarray
    spans: np.ndarray | None


class TextEncoder:
    """An encoder backed by a ``tokenizers`` file, whose contents are serialized with the tasks.

    Special tokens are neither added nor recognised: their strings are encoded as ordinary text.
    Raises ``ValueError`` if the tokenizer does not split its input into words.
    """

    def __init__(self, path: str | Path):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._ranks = _extract_byte_ranks(json.loads(self._definition))
        expected = self._load().encode(_PROBE_TEXT, add_special_tokens=False)
        (actual,) = self.encode([pa.record_batch({"text": [_PROBE_TEXT]})])
        if actual.ids.tolist() != expected.ids:
            raise ValueError(f"the tokens of {path} depend on text beyond their word")

    def encode(
        self, batches: Iterable[pa.RecordBatch], spans: bool = False
    ) -> Iterator[EncodedBatch]:
        """Tokenize each ``text`` in full, optionally including the tokens' character spans."""
        shards = arrays.group_into_shards(batches, SHARD_BYTES)
        return (
            self._by_ranks(shards, spans)
            if self._ranks
            else self._by_tokenizer(shards, spans)
        )

    def _by_tokenizer(self, shards: Shards, spans: bool) -> Iterator[EncodedBatch]:
        encode_words = partial(_encode_with_spans, self._load())
        for shard in shards:
            yield from _encode_shard(shard, encode_words, spans)

    def _by_ranks(self, shards: Shards, spans: bool) -> Iterator[EncodedBatch]:
        """Encode with ``tiktoken``, which is faster but does not track offsets.

        Byte-level tokens cover the text contiguously, so spans can be derived from their lengths.
        """
        encoding = tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )
        token_bytes = np.zeros(encoding.n_vocab, np.int32)
        token_bytes[list(self._ranks.values())] = list(map(len, self._ranks))
        for shard in shards:
            for encoded in _encode_shard(
                shard, partial(_encode_ids_only, encoding), with_spans=False
            ):
                yield (
                    encoded._replace(spans=_token_char_spans(encoded, token_bytes))
                    if spans
                    else encoded
                )

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _encode_shard(
    shard: list[pa.RecordBatch],
    encode_words: Callable[[list[str]], WordTokens],
    with_spans: bool,
) -> Iterator[EncodedBatch]:
    chunks, chunked_batches = split_into_distinct_chunks(shard)
    results = [[np.empty(0, np.int32)] * 3]
    for chunk_slice in arrays.cuts(
        pc.binary_length(chunks).to_numpy(), _CHUNK_BYTES_PER_CALL
    ):
        words = chunks[chunk_slice].to_numpy(zero_copy_only=False).tolist()
        results.append(
            [np.fromiter(values, np.int32) for values in encode_words(words)]
        )
    ids, sizes, spans = map(np.concatenate, zip(*results))
    token_offsets = arrays.sizes_to_offsets(sizes)
    lengths = pc.utf8_length(chunks).to_numpy()
    for chunked in chunked_batches:
        token_indices, offsets = chunked.expand(token_offsets)
        batch_spans = None
        if with_spans:
            chunk_starts = np.repeat(
                arrays.sizes_to_offsets(lengths[chunked.codes])[:-1],
                sizes[chunked.codes],
            )
            batch_spans = (
                spans.reshape(-1, 2).take(token_indices, axis=0).T + chunk_starts
            )
        yield EncodedBatch(chunked.batch, ids[token_indices], offsets, batch_spans)


def _token_char_spans(encoded: EncodedBatch, token_bytes: np.ndarray) -> np.ndarray:
    """Return each token's character span, including characters whose bytes it only partly covers."""
    data, _ = arrays.flatten_bytes(encoded.batch["text"])
    cumulative_chars = np.cumsum(data & 0xC0 != 0x80)
    byte_offsets = arrays.sizes_to_offsets(token_bytes[encoded.ids])
    return np.stack(
        [
            cumulative_chars[byte_offsets[:-1]] - 1,
            cumulative_chars[byte_offsets[1:] - 1],
        ]
    )


def _encode_with_spans(tokenizer: Tokenizer, words: list[str]) -> WordTokens:
    encoding = tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
    sizes = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))
    return encoding.ids, sizes, chain.from_iterable(encoding.offsets)


def _encode_ids_only(encoding: tiktoken.Encoding, words: list[str]) -> WordTokens:
    ids = list(map(encoding.encode_ordinary, words))
    return chain.from_iterable(ids), map(len, ids), ()


def _extract_byte_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for plain byte-level BPE with ids in merge order, else return None."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    required_config = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    extra_processing = definition["normalizer"] or definition["post_processor"]
    if (
        extra_processing
        or "merges" not in model
        or not required_config.items() <= pre_tokenizer.items()
    ):
        return None
    # Printable bytes map to themselves; the rest are remapped to code points starting at 256.
    printable = {
        ord(char) for char in pre_tokenizers.ByteLevel.alphabet() if ord(char) < 256
    }
    code_point_to_byte = dict(enumerate(sorted(set(range(256)) - printable), 256))
    merged = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    if not all(model["vocab"][a] < model["vocab"][b] for a, b in pairwise(merged)):
        return None
    tokens = [*pre_tokenizers.ByteLevel.alphabet(), *merged]
    return {
        token.translate(code_point_to_byte).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }
