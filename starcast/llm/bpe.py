"""Byte-pair encoding and decoding of a corpus, with a vocabulary in the `tokenizers` format.

Each task splits its texts into snippets and encodes each distinct snippet once. The `tokenizers`
package is used only for normalization and pre-tokenization, so that its Unicode tables apply.
`pair_index` then applies the merges to the task's words in bulk.
"""

from __future__ import annotations

import io
import json
import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from string import ascii_letters
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from tokenizers import Tokenizer

from starcast.llm import arrays
from starcast.llm.corpus import prepare_for_python_udf, texts
from starcast.llm.pair_index import MergeRules, apply_merges

# Bytes of text per pair index. Larger values deduplicate more words but use more memory.
INDEX_BYTES = 1 << 23

# Tokenizer steps and split patterns known to give the same result on snippets as on the full text.
_LOCAL_STEPS = {"Sequence", "NFC", "NFD", "Lowercase", "ByteLevel", "Replace", "Split"}
_LOCAL_PATTERNS = {r"\s+", r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}

# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible in Latin-1, else one from U+0100 onward."""
    non_printable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    return [
        chr(0x100 + non_printable.index(byte) if byte in non_printable else byte)
        for byte in range(256)
    ]


def _iter_steps(step: dict[str, Any] | None) -> Iterator[dict[str, Any]]:
    """Yield a normalizer or pre-tokenizer and all of its nested steps."""
    if step:
        yield step
        for child in step.get("normalizers", []) + step.get("pretokenizers", []):
            yield from _iter_steps(child)


def _is_supported(spec: dict[str, Any]) -> bool:
    steps = [*_iter_steps(spec["normalizer"]), *_iter_steps(spec["pre_tokenizer"])]
    patterns = {step["pattern"].get("Regex") for step in steps if "pattern" in step}
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        spec["model"]["type"] == "BPE"
        and {"ByteLevel"} <= {step["type"] for step in steps} <= _LOCAL_STEPS
        and patterns <= _LOCAL_PATTERNS
        and any(step["type"] == "Split" or step.get("use_regex") for step in steps)
        and not any(step.get("add_prefix_space") for step in steps)
        and not any(spec["model"].get(option) for option in model_options)
        and not any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
        and not any(
            re.search(r"\s", token["content"]) for token in spec["added_tokens"]
        )
        and (spec["decoder"] is None or spec["decoder"]["type"] == "ByteLevel")
    )


def _build_split_tables(special_tokens: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of whether a split before, or between, two bytes preserves tokenization.

    It is safe to split before a space or newline followed by a word, and between an ASCII letter
    and sentence punctuation. Neither applies where a special token may be involved.
    """
    split_before, split_between = np.zeros((2, 256, 256), bool)
    split_before[list(b" \n"), 0x21:] = True
    split_before[:, _UNICODE_SPACE_LEAD_BYTES] = False
    split_between[np.ix_(list(ascii_letters.encode()), list(b".,;:!?"))] = True
    for token in (list(token.encode()) for token in special_tokens):
        split_before[:, token[0]] = split_between[token[:-1], token[1:]] = False
    return split_before, split_between


def _split_into_snippets(
    column: pa.Array, split_before: np.ndarray, split_between: np.ndarray
) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Return each text's snippet offsets and the dictionary-encoded snippets."""
    offsets = arrays.lengths_to_offsets(pc.binary_length(column).to_numpy())
    data = np.frombuffer(b"".join(column.cast(pa.binary()).to_pylist()), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
    is_boundary[: len(pairs)] = split_before.take(pairs)
    is_boundary[1 : len(pairs) + 1] |= split_between.take(pairs)
    # A text's last byte is paired with the next text's first byte, so it can't indicate a split.
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    snippets = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return np.searchsorted(boundaries, offsets), snippets.dictionary_encode()


@dataclass(frozen=True)
class _Decoder:
    """Decodes token ids by looking up their bytes and joining them with a separator."""

    spellings: pa.Array
    separator: bytes

    def __call__(self, lists: pa.ListArray) -> pa.Array:
        in_vocab = np.append(
            self.spellings.is_valid().to_numpy(zero_copy_only=False), False
        )
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        chunks = []
        for row_slice in arrays.slice_by_size(lengths + 1, arrays.BLOCK_BYTES):
            token_ids = lists[row_slice].flatten().fill_null(-1).to_numpy()
            is_known = in_vocab[token_ids.clip(-1, len(self.spellings))]
            offsets = arrays.lengths_to_offsets(is_known)[
                arrays.lengths_to_offsets(lengths[row_slice])
            ]
            tokens = arrays.to_list_array(
                offsets, self.spellings.take(token_ids[is_known])
            )
            chunks.append(pc.binary_join(tokens, self.separator))
        return pa.concat_arrays(chunks)


def _pack_token_ids(lists: pa.ListArray) -> pa.Array:
    offsets, ids = arrays.from_list_array(lists)
    return pa.array(
        [
            row_tokens.tobytes()
            for row_tokens in np.split(ids.astype("<u4"), offsets[1:-1])
        ]
    )


def _decode_utf8(text_bytes: Column) -> Column:
    return make_valid_utf8(text_bytes.cast("string"))


@dataclass(frozen=True)
class _Encoder:
    """Encodes texts in a task. `byte_ids` has one row for non-final and one for word-final bytes."""

    splitter_json: str
    special_ids: dict[str, int]
    byte_ids: np.ndarray
    merges: MergeRules

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = Tokenizer.from_str(self.splitter_json)
        split_tables = _build_split_tables(self.special_ids)
        for table in arrays.rebatch_by_bytes(batches, INDEX_BYTES):
            yield from self._encode_table(table, splitter, split_tables)

    def _encode_table(
        self,
        table: pa.Table,
        splitter: Tokenizer,
        split_tables: tuple[np.ndarray, np.ndarray],
    ) -> Iterator[pa.RecordBatch]:
        """Encode the distinct snippets across all blocks, then reassemble each block's tokens."""
        split_blocks = [
            _split_into_snippets(block, *split_tables) for block in table["text"].chunks
        ]
        snippets = (
            pa.chunked_array([chunk for _, chunk in split_blocks])
            .unify_dictionaries()
            .chunks
        )
        offsets, tokens = self._encode_distinct(snippets[0].dictionary, splitter)
        lengths = np.diff(offsets)
        for doc_ids, (text_offsets, _), chunk in zip(
            table["doc_id"].chunks, split_blocks, snippets
        ):
            indices = chunk.indices.to_numpy()
            ids = tokens[arrays.ranges(offsets[indices], lengths[indices])]
            lists = arrays.to_list_array(
                arrays.lengths_to_offsets(lengths[indices])[text_offsets], ids
            )
            yield pa.record_batch({"doc_id": doc_ids, "ids": lists})

    def _encode_distinct(
        self, snippets: pa.Array, splitter: Tokenizer
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the snippets and return their offsets and flattened token ids."""
        normalize = splitter.normalizer.normalize_str if splitter.normalizer else str
        pre_tokenize = splitter.pre_tokenizer.pre_tokenize_str
        special_tokens = sorted(self.special_ids, key=len, reverse=True)
        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        # Use flat buffers, since lists of strings would take ten times the memory.
        word_buffer = io.StringIO()
        lengths = array("q")
        word_offsets = array("q", [0])
        special_words = {}
        for start in range(0, len(snippets), 4096):
            for snippet in snippets[start : start + 4096].to_numpy(
                zero_copy_only=False
            ):
                for part in special_pattern.split(snippet):
                    if part in self.special_ids:
                        special_words[len(lengths)] = self.special_ids[part]
                        lengths.append(word_buffer.write("!"))
                    else:
                        lengths.extend(
                            [
                                word_buffer.write(word)
                                for word, _ in pre_tokenize(normalize(part))
                            ]
                        )
                word_offsets.append(len(lengths))

        offsets = arrays.lengths_to_offsets(lengths)
        code_points = np.frombuffer(word_buffer.getvalue().encode("utf-16-le"), "<u2")
        tokens = self.byte_ids[0][code_points]
        tokens[offsets[1:] - 1] = self.byte_ids[1][code_points[offsets[1:] - 1]]
        tokens[offsets[list(special_words)]] = list(special_words.values())
        offsets, tokens = apply_merges(self.merges, offsets, tokens)
        return offsets[word_offsets], tokens


class BytePairCodec:
    """A byte-level BPE encoder and decoder, loaded from a local `tokenizers` JSON file.

    Results match that package's `encode(text, add_special_tokens=False)`, without truncation or
    padding, and its `decode(ids, skip_special_tokens=False)`. A file is rejected if this can't be
    guaranteed. The vocabulary is serialized with the tasks; its size is independent of the corpus.
    """

    def __init__(self, path: str) -> None:
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_supported(spec):
            raise ValueError(
                f"{path} is no plain byte-level BPE that splits at white space"
            )
        vocab = spec["model"]["vocab"]
        rules = spec["model"]["merges"]
        alphabet = _byte_alphabet()
        pairs = (rule.split(" ") if isinstance(rule, str) else rule for rule in rules)
        merges = MergeRules(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        if not merges.build_on_earlier_ranks():
            raise ValueError(
                f"the merges of {path} aren't in the order of their training"
            )

        byte_ids = np.zeros((2, ord(max(alphabet)) + 1), np.int32)
        for row, suffix in zip(
            byte_ids, ("", spec["model"].get("end_of_word_suffix") or "")
        ):
            row[list(map(ord, alphabet))] = [vocab[char + suffix] for char in alphabet]
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        splitter_spec = {
            **spec,
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._encoder = _Encoder(
            json.dumps(splitter_spec), special_ids, byte_ids, merges
        )

        # Without a decoder, the raw token strings are joined with spaces.
        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        bytes_by_id = {
            id_: (
                token.translate(char_to_byte).encode("latin-1")
                if spec["decoder"]
                else token.encode()
            )
            for token, id_ in vocab.items()
        } | {id_: token.encode() for token, id_ in special_ids.items()}
        decode_table = pa.array(
            map(bytes_by_id.get, range(max(bytes_by_id) + 1)), pa.binary()
        )
        self._decoder = _Decoder(decode_table, b"" if spec["decoder"] else b" ")

    def encode(self, docs: DataFrame, formats: Sequence[str] = ("ids",)) -> DataFrame:
        """Return `doc_id`, `n_tokens` and the tokens in each requested format, without a shuffle.

        The formats are `ids` (a list of token ids), `packed` (the ids as little-endian unsigned
        32-bit integers) and `decoded` (the ids decoded back to text).

        Null and empty texts produce no tokens, and texts are never truncated. Rows are encoded
        independently, so null and duplicate `doc_id` values are preserved. Other columns are
        ignored, and empty input produces empty output.
        """
        encoder = self._encoder
        formatters = {
            "ids": lambda lists: lists,
            "packed": _pack_token_ids,
            "decoded": self._decoder,
        }
        selected_formatters = {fmt: formatters[fmt] for fmt in formats}

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in encoder(batches):
                n_tokens = pc.list_value_length(batch["ids"]).cast(pa.int64())
                outputs = {
                    fmt: formatter(batch["ids"])
                    for fmt, formatter in selected_formatters.items()
                }
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "n_tokens": n_tokens, **outputs}
                )

        columns = "".join(
            f", {f} {'array<int>' if f == 'ids' else 'binary'}"
            for f in selected_formatters
        )
        df = prepare_for_python_udf(texts(docs)).mapInArrow(
            encode_batches, f"doc_id bigint, n_tokens bigint{columns}"
        )
        if "decoded" in selected_formatters:
            df = df.withColumn("decoded", _decode_utf8(col("decoded")))
        return df

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, treating null lists as empty and skipping null or unknown ids."""
        decoder = self._decoder

        @arrow_udf("binary")
        def decode_to_bytes(lists: pa.Array) -> pa.Array:
            return decoder(lists)

        return _decode_utf8(decode_to_bytes(ids))
