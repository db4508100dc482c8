"""Encode and decode documents with a byte-level BPE tokenizer.

Results match the ``tokenizers`` library for the same file, with no special tokens added or skipped
and no truncation or padding. Arrow deduplicates the words in each batch, and only those missing
from the task's cache are split and merged.
"""

import json
import re
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from quoteloom.llm.batches import (
    from_byte_buffer,
    iter_batch_slices,
    lengths_to_offsets,
    rebatch_by_size,
    to_byte_buffer,
)
from quoteloom.llm.bpe_merges import MergeTable
from quoteloom.llm.columns import text, with_struct_fields

# The two published pre-tokenization patterns: the first keeps whitespace, the second drops it.
SPACE_PREFIXED_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|[\s]+(?![^\s])|[\s]+"
BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_CHUNK_CACHE_SIZE = 1_000_000
_PORTION_BYTES = 4 << 20


def _bytes_to_unicode() -> list[str]:
    """Return each byte's vocabulary character: itself if visible, else one from U+0100 onwards."""
    remapped = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]


def _get_word_pattern(config: dict) -> str:
    """Return the tokenizer's word pattern. Raise unless chunking at whitespace is known to be safe."""
    model = config["model"]
    added_tokens = config["added_tokens"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    is_plain_bpe = model["type"] == "BPE" and not any(
        map(model.get, unsupported_options)
    )
    for token in added_tokens:
        is_plain_bpe &= not any(map(token.get, unsupported_flags)) and not re.search(
            r"\s", token["content"]
        )
    match is_plain_bpe and config["pre_tokenizer"]:
        case {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}:
            if config["normalizer"] is None:
                return SPACE_PREFIXED_WORD_PATTERN
        case {
            "pretokenizers": [split, {"use_regex": False, "add_prefix_space": False}]
        }:
            if (split.get("pattern"), split.get("behavior")) == (
                {"Regex": BARE_WORD_PATTERN},
                "Removed",
            ):
                return BARE_WORD_PATTERN
    raise ValueError(
        "only plain byte-level BPE tokenizers with a known word pattern are supported"
    )


class _PreTokenizer:
    """Splits text like ``tokenizers``, using the faster ``re`` module.

    Character classes are expanded to explicit ranges to avoid Unicode version mismatches. Text
    outside the Basic Multilingual Plane (BMP) falls back to ``tokenizers``.
    """

    def __init__(self, pattern: str):
        self.library = Split(Regex(pattern), "removed", invert=True)
        bmp_chars = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x10000))))
        for char_class in (r"\p{L}", r"\p{N}", r"\s"):
            runs = Split(
                Regex(f"{char_class}+"), "removed", invert=True
            ).pre_tokenize_str(bmp_chars)
            ranges = "".join(
                f"\\u{ord(run[0]):04x}-\\u{ord(run[-1]):04x}" for run, _ in runs
            )
            pattern = pattern.replace(char_class, ranges)
        self.basic = re.compile(pattern)

    def __call__(self, texts: list[str]) -> list[list[str]]:
        words = list(map(self.basic.findall, texts))
        has_non_bmp = pc.match_substring_regex(
            pa.array(texts, pa.string()), r"[^\x{0}-\x{FFFF}]"
        )
        for i in pc.indices_nonzero(has_non_bmp).to_pylist():
            words[i] = [word for word, _ in self.library.pre_tokenize_str(texts[i])]
        return words


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


class BytePairTokenizer:
    """A BPE tokenizer loaded from the JSON file at ``path``. Executors do not need the file."""

    def __init__(self, path: str):
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        self._split = _PreTokenizer(_get_word_pattern(config))
        self._normalizer = Tokenizer.from_str(config_json).normalizer

        vocab = config["model"]["vocab"]
        suffix = config["model"]["end_of_word_suffix"] or ""
        self._inner = np.array([vocab[char] for char in _bytes_to_unicode()], np.int32)
        self._final = np.array(
            [vocab[char + suffix] for char in _bytes_to_unicode()], np.int32
        )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        self._merges = MergeTable(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )

        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first))})"
        )

        token_bytes = {token: token.encode() for token in vocab | self._special}
        if config["decoder"] is None:
            self._separator = b" "
        elif config["decoder"]["type"] == "ByteLevel":
            byte_decoder = {
                ord(char): byte for byte, char in enumerate(_bytes_to_unicode())
            }
            token_bytes |= {
                token: token.translate(byte_decoder).encode("latin-1")
                for token in vocab
            }
            self._separator = b""
        else:
            raise ValueError("only the byte-level decoder, or none, is supported")
        id_to_bytes = {
            token_id: token_bytes[token]
            for token, token_id in (vocab | self._special).items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )

    def _encode_ordinary(self, texts: list[str]) -> pa.ListArray:
        if self._normalizer:
            texts = list(map(self._normalizer.normalize_str, texts))
        words = self._split(texts)
        data, offsets = to_byte_buffer(
            pa.array(list(chain.from_iterable(words)), pa.string())
        )
        symbols = self._inner[data]
        symbols[offsets[1:] - 1] = self._final[data[offsets[1:] - 1]]
        tokens, counts = self._merges.apply(symbols, offsets)
        ids_by_word = pa.ListArray.from_arrays(lengths_to_offsets(counts), tokens)
        return _concat_lists(ids_by_word, lengths_to_offsets(list(map(len, words))))

    def _encode_chunks(self, chunks: list[str]) -> pa.ListArray:
        if not self._special or not self._special_pattern.search(" ".join(chunks)):
            return self._encode_ordinary(chunks)
        parts_by_chunk = list(map(self._special_pattern.split, chunks))
        parts = list(chain.from_iterable(parts_by_chunk))
        special_ids = pa.array(
            [[token_id] for token_id in self._special.values()], pa.list_(pa.int32())
        )
        special_ids = special_ids.take(
            pc.index_in(pa.array(parts), pa.array(list(self._special)))
        )
        ids_by_part = pc.coalesce(special_ids, self._encode_ordinary(parts))
        return _concat_lists(
            ids_by_part, lengths_to_offsets(list(map(len, parts_by_chunk)))
        )

    def encode_batches(self, batches: Iterable[pa.Array]) -> Iterator[pa.ListArray]:
        """Encode non-null, valid UTF-8 texts to token ids, in order. Batch sizes may change."""
        empty_cache = pa.array([], pa.binary()), pa.array([], pa.list_(pa.int32()))
        cached_chunks, cached_ids = empty_cache
        for texts in rebatch_by_size(batches, _PORTION_BYTES):
            data, offsets = to_byte_buffer(texts)
            # A space or newline is a word boundary unless followed by whitespace or the end of the
            # text. The four lead bytes below can start a non-ASCII whitespace character.
            whitespace_indices = np.flatnonzero(
                (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
            )
            next_bytes = data[whitespace_indices + 1]
            is_boundary = np.zeros(len(data) + 1, bool)
            is_boundary[whitespace_indices] = (next_bytes > ord(" ")) & ~np.isin(
                next_bytes, (0xC2, 0xE1, 0xE2, 0xE3)
            )
            is_boundary[offsets - 1] = False
            is_boundary[offsets] = True
            chunk_offsets = np.flatnonzero(is_boundary)
            chunks = from_byte_buffer(data, chunk_offsets).dictionary_encode()

            if (
                len(cached_chunks) > _CHUNK_CACHE_SIZE
                or cached_chunks.nbytes > 4 * _PORTION_BYTES
            ):
                cached_chunks, cached_ids = empty_cache
            cache_indices = (
                pc.index_in(chunks.dictionary, cached_chunks)
                .fill_null(-1)
                .to_numpy()
                .copy()
            )
            new_chunks = chunks.dictionary.filter(cache_indices < 0)
            cache_indices[cache_indices < 0] = np.arange(
                len(cached_chunks), len(cached_chunks) + len(new_chunks)
            )
            new_ids = (
                self._encode_chunks(
                    batch.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
                )
                for batch in rebatch_by_size([new_chunks], _PORTION_BYTES // 8)
            )
            cached_chunks = pa.concat_arrays([cached_chunks, new_chunks])
            cached_ids = pa.concat_arrays([cached_ids, *new_ids])
            ids_by_chunk = cached_ids.take(cache_indices[chunks.indices.to_numpy()])
            yield _concat_lists(ids_by_chunk, np.searchsorted(chunk_offsets, offsets))

    def decode_batches(self, batches: Iterable[pa.ListArray]) -> Iterator[pa.Array]:
        """Decode lists of token ids to texts, in order. Batch sizes may change."""
        for id_lists in batches:
            for row_slice in iter_batch_slices(
                id_lists.value_lengths(), _PORTION_BYTES // 8
            ):
                ids = id_lists[row_slice].flatten().fill_null(-1).to_numpy()
                in_range = (ids >= 0) & (ids < len(self._spellings))
                offsets = lengths_to_offsets(
                    id_lists[row_slice].value_lengths().fill_null(0).to_numpy()
                )
                tokens = self._spellings.take(ids[in_range]).fill_null(b"")
                token_lists = pa.ListArray.from_arrays(
                    lengths_to_offsets(in_range)[offsets], tokens
                )
                joined = pc.binary_join(token_lists, self._separator).to_pylist()
                yield pa.array(
                    [raw.decode(errors="replace") for raw in joined], pa.string()
                )


def tokenizable_text() -> Column:
    return F.make_valid_utf8(text())


def encode(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Add an ``ids`` column with the token ids of each full text.

    Null text produces no tokens, special tokens in the text map to their ids, and invalid UTF-8
    bytes are treated as U+FFFD.
    """

    @F.arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return tokenizer.encode_batches(batches)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each reference to the ids.
    return docs.withColumn("ids", token_ids.asNondeterministic()(tokenizable_text()))


def decode(rows: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Add a ``decoded`` column with the text for each row's ``ids``.

    Null lists are treated as empty, and null or unknown ids are skipped. If the tokenizer has no
    decoder, tokens are joined with spaces.
    """

    @F.arrow_udf("string")
    def token_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return tokenizer.decode_batches(batches)

    return rows.withColumn("decoded", token_text("ids"))


def round_trip(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Encode and decode in a single UDF, using one Python worker per task instead of two."""

    @F.arrow_udf("ids array<int>, decoded string")
    def ids_and_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in tokenizer.encode_batches(batches):
            decoded = pa.concat_arrays(list(tokenizer.decode_batches([ids])))
            yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    return with_struct_fields(docs, ids_and_text(tokenizable_text()))
