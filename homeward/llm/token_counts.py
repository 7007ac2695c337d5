"""Token counting for byte-level BPE, with merges vectorized across all pre-tokens in a batch.

The pre-tokens are stored in one ragged array. In each iteration, every pre-token merges all occurrences of its own
lowest-ranked pair, and those with no mergeable pair leave the active set. The remaining symbols are the tokens.
"""

import json
import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from homeward.errors import InputError
from homeward.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from homeward.llm.tokenization import ENCODING_CHUNK_BYTES, BroadcastTokenizer
from homeward.llm.workers import Text, chunks, to_utf8
from homeward.tasks import Batches, map_batches

_NO_MERGE = np.iinfo(np.int32).max
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


def count_tokens(
    docs: DataFrame, tokenizer_file: str, text: Text = "text"
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each input row, without a shuffle.

    Counts match the tokenizers library with no special tokens added; a special token that appears in a text counts
    as one. Null and empty texts count as zero. Null ids and duplicate rows pass through; empty input returns no rows.
    """
    tokenizer = BroadcastTokenizer.load(docs.sparkSession, tokenizer_file)
    _require_plain_byte_bpe(json.loads(tokenizer.definition.value))

    def count_batch_tokens(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            for rows in chunks(batch["text"], ENCODING_CHUNK_BYTES):
                texts = batch["text"][rows].to_pylist()
                counts = tokenizer.encoder(VectorizedBpeMerger).encode(texts).lengths
                yield {
                    "doc_id": batch["doc_id"][rows],
                    "n_bytes": list(map(len, texts)),
                    "n_tokens": counts,
                }

    utf8_docs = docs.select("doc_id", to_utf8(text).alias("text"))
    return map_batches(
        utf8_docs, count_batch_tokens, "doc_id long, n_bytes long, n_tokens long"
    )


class VectorizedBpeMerger:
    """Applies a tokenizer's merge rules with array operations. The tokenizer itself only does pre-tokenization."""

    def __init__(self, tokenizer: Tokenizer):
        definition = json.loads(tokenizer.to_str())
        vocabulary = definition["model"]["vocab"]
        merges = _parse_merge_rules(definition)
        self._merged_ids = np.array(
            [vocabulary[left + right] for left, right in merges], np.uint32
        )
        # A sentinel key larger than any pair keeps searchsorted results in bounds.
        pairs = np.array(
            [
                *(vocabulary[left] << 32 | vocabulary[right] for left, right in merges),
                2**63 - 1,
            ]
        )
        self._pair_ranks = np.argsort(pairs).astype(np.int32)
        self._pairs = pairs[self._pair_ranks]
        max_code_point = max(map(ord, ByteLevel.alphabet()))
        self._symbol_ids = np.array(
            [vocabulary.get(chr(code), 0) for code in range(max_code_point + 1)],
            np.uint32,
        )
        self._special_ids = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str

    def __call__(self, texts: list[str]) -> RaggedArray:
        """Return the token ids of each text."""
        pre_tokens = []
        boundaries = [0]
        special_tokens = {}
        for text in texts:
            for segment in self._special.split(text):
                if segment in self._special_ids:
                    special_tokens[len(pre_tokens)] = self._special_ids[segment]
                    pre_tokens.append("?")
                else:
                    pre_tokens.extend(
                        [piece for piece, _ in self._pre_tokenize(segment)]
                    )
            boundaries.append(len(pre_tokens))
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-16-le"), "<u2")
        symbols = RaggedArray.from_lengths(
            self._symbol_ids[code_points], list(map(len, pre_tokens))
        )
        symbols.values[symbols.offsets[list(special_tokens)]] = list(
            special_tokens.values()
        )
        return self.merge(symbols).join_rows(np.array(boundaries))

    def merge(self, sequences: RaggedArray) -> RaggedArray:
        """Apply the merge rules to each symbol sequence until no rule matches. Sequences must be non-empty."""
        symbols = sequences.values.copy()
        lengths = sequences.lengths
        active_rows = np.arange(len(sequences))
        # ranks[i] is the merge rank of the pair formed by symbol i and the next symbol in its sequence.
        is_last = np.zeros(len(symbols), bool)
        is_last[sequences.offsets[1:] - 1] = True
        ranks = self._ranks_at(symbols, is_last, np.arange(len(symbols)))
        tokens = np.empty_like(symbols)
        token_counts = np.zeros_like(lengths)

        while len(active_rows):
            starts = lengths_to_offsets(lengths)[:-1]
            min_ranks = np.minimum.reduceat(ranks, starts)
            target_ranks = np.repeat(min_ranks, lengths)
            is_done = min_ranks == _NO_MERGE
            keep = target_ranks != _NO_MERGE
            tokens[
                concat_ranges(sequences.offsets[active_rows[is_done]], lengths[is_done])
            ] = symbols[~keep]
            token_counts[active_rows[is_done]] = lengths[is_done]

            matches = _drop_overlapping_matches(
                np.flatnonzero(keep & (ranks == target_ranks))
            )
            symbols[matches], is_last[matches] = (
                self._merged_ids[ranks[matches]],
                is_last[matches + 1],
            )
            keep[matches + 1] = False
            is_merged = np.zeros(len(symbols), bool)
            is_merged[matches] = True
            lengths = np.add.reduceat(keep, starts, dtype=np.int64)[~is_done]
            active_rows = active_rows[~is_done]
            symbols = symbols[keep]
            ranks = ranks[keep]
            is_last = is_last[keep]
            is_merged = is_merged[keep]
            changed = np.flatnonzero(is_merged | np.roll(is_merged, -1))
            ranks[changed] = self._ranks_at(symbols, is_last, changed)
        return RaggedArray.from_lengths(
            tokens[concat_ranges(sequences.offsets[:-1], token_counts)], token_counts
        )

    def _ranks_at(
        self, symbols: np.ndarray, is_last: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        pairs = symbols[indices].astype(np.int64) << 32 | symbols.take(
            indices + 1, mode="clip"
        )
        candidates = np.searchsorted(self._pairs, pairs)
        return np.where(
            (self._pairs[candidates] == pairs) & ~is_last[indices],
            self._pair_ranks[candidates],
            _NO_MERGE,
        )


def _drop_overlapping_matches(indices: np.ndarray) -> np.ndarray:
    """Keep every second match in a run, from the left, because adjacent matches (as in ``aaaa``) share a symbol."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(indices, prepend=-2) > 1, indices, 0)
    )
    return indices[(indices - run_starts) % 2 == 0]


def _parse_merge_rules(definition: dict) -> list[list[str]]:
    return [
        rule.split(" ") if isinstance(rule, str) else rule
        for rule in definition["model"]["merges"]
    ]


def _require_plain_byte_bpe(definition: dict) -> None:
    model = definition["model"]
    if (
        model.get("type") != "BPE"
        or definition["normalizer"]
        or '"ByteLevel"' not in json.dumps(definition["pre_tokenizer"])
        or not model["vocab"].keys() >= set(ByteLevel.alphabet())
        or any(model.get(option) for option in _UNSUPPORTED_OPTIONS)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in definition["added_tokens"]
        )
    ):
        raise InputError("token counts need a plain byte-level BPE tokenizer")
    merges = _parse_merge_rules(definition)
    rank_by_symbol = {left + right: rank for rank, (left, right) in enumerate(merges)}
    if any(
        rank_by_symbol.get(symbol, -1) > rank
        for rank, rule in enumerate(merges)
        for symbol in rule
    ):
        raise InputError(
            "token counts need merge rules that use no symbol before the rule that makes it"
        )
