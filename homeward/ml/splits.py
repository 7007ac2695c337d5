"""Reproducible, exact-size train/test splits that need no sort or shuffle of the rows.

Each row gets a seeded 64-bit hash of its id. Within each label, the rows with the smallest hashes
form the test set and the next ones form the validation set. A few histogram passes over the id
column find the hashes at those two cutoffs, so assigning a row only takes a comparison with constants.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import ceil, floor
from typing import NamedTuple

from pyspark.sql import DataFrame

from homeward.errors import InputError
from homeward.functions.sql import sql_explode_rows
from homeward.schemas import TARGET, label_column

SEED = 42
TEST_SHARE = Fraction(1, 5)
# Fraction of the training rows held out for early stopping during boosting.
VALIDATION_SHARE = Fraction(1, 10)
ROW_ID = "source_row_id"

# Each pass extends the hash prefix by up to ten bits, so it returns at most 1,024 bins per stratum and cutoff.
_HISTOGRAM_SHIFTS = (54, 44, 34, 24, 14, 4, 0)


@dataclass(frozen=True)
class Split:
    """SQL predicates that select the test rows and the validation subset of the training rows."""

    is_test: str
    is_validation: str
    label_counts: Mapping[int, int]
    test_rows: int

    @property
    def train_rows(self) -> int:
        return sum(self.label_counts.values()) - self.test_rows

    @property
    def side(self) -> str:
        """SQL expression that evaluates to ``test`` or ``train``."""
        return f"if({self.is_test}, 'test', 'train')"


class _Cutoff(NamedTuple):
    """The boundary just above the ``rank`` smallest hashes for one label of one split."""

    split_no: int
    label: int
    rank: int


class _HistogramBin(NamedTuple):
    """A bit prefix and the number of hashes that share it."""

    leading_bits: int
    size: int


type _Histograms = Mapping[tuple[int, int], list[_HistogramBin]]


def holdout_split(df: DataFrame, seed: int = SEED) -> Split:
    """Build an unstratified 80/20 split based only on the row ids."""
    return stratified_splits(df, ["0"], seed=seed)[0]


def horizon_splits(
    training_df: DataFrame, horizons: Sequence[int], seed: int = SEED
) -> dict[int, Split]:
    """Build a stratified split of the training table for each horizon."""
    splits = stratified_splits(
        training_df, [label_column(days) for days in horizons], seed=seed
    )
    return dict(zip(horizons, splits, strict=True))


def stratified_splits(
    df: DataFrame,
    label_exprs: Sequence[str],
    test_share: Fraction = TEST_SHARE,
    seed: int = SEED,
) -> list[Split]:
    """Build one stratified split per binary (1/0) label expression. All splits share the same passes over the data."""
    hash_sql = f"xxhash64({seed}, {ROW_ID})"
    hashes_df = df.selectExpr(
        f"{hash_sql} AS draw",
        f"posexplode(array({', '.join(label_exprs)})) AS (split_no, label)",
    )
    coarse_histograms = _build_histograms(hashes_df, _HISTOGRAM_SHIFTS[0])
    label_counts = [
        {
            label: sum(bin_.size for bin_ in bins)
            for (hist_split_no, label), bins in coarse_histograms.items()
            if hist_split_no == split_no
        }
        for split_no in range(len(label_exprs))
    ]
    split_cutoffs = [
        _plan_cutoffs(split_no, counts, test_share)
        for split_no, counts in enumerate(label_counts)
    ]
    bounds = _find_upper_bounds(
        hashes_df,
        coarse_histograms,
        {cutoff for test, held_out in split_cutoffs for cutoff in test + held_out},
    )

    def build_predicate(cutoffs: list[_Cutoff]) -> str:
        conditions = (
            f"{label_exprs[cutoff.split_no]} = {cutoff.label} AND {hash_sql} <= {bounds[cutoff]}L"
            for cutoff in cutoffs
        )
        return f"({' OR '.join(conditions) or 'false'})"

    return [
        Split(
            build_predicate(test),
            f"({build_predicate(held_out)} AND NOT {build_predicate(test)})",
            counts,
            sum(cutoff.rank for cutoff in test),
        )
        for counts, (test, held_out) in zip(label_counts, split_cutoffs, strict=True)
    ]


def holdout_assignments(training_df: DataFrame, split: Split) -> DataFrame:
    """Return each row's target and train/test assignment, along with the test set size."""
    return training_df.selectExpr(
        ROW_ID, TARGET, f"{split.side} AS split", f"{split.test_rows}L AS test_rows"
    )


def horizon_assignments(
    training_df: DataFrame,
    splits: Mapping[int, Split],
    per_horizon_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the label, train/test assignment and test set size for each training row and horizon.

    Each name in ``per_horizon_cols`` adds a column that takes its value from ``<name>_<horizon>``.
    """
    assignments_sql = sql_explode_rows(
        {
            "window_days": days,
            "label": label_column(days),
            "split": split.side,
            "test_rows": f"{split.test_rows}L",
            **{name: f"{name}_{days}" for name in per_horizon_cols},
        }
        for days, split in splits.items()
    )
    return training_df.selectExpr(ROW_ID, assignments_sql)


def _plan_cutoffs(
    split_no: int, counts: Mapping[int, int], test_share: Fraction
) -> tuple[list[_Cutoff], list[_Cutoff]]:
    """Return the per-label cutoffs for the test set, and for the test and validation sets combined."""
    test_counts = _allocate_quotas(counts, test_share)
    validation_counts = _allocate_quotas(
        {label: counts[label] - test_counts[label] for label in counts},
        VALIDATION_SHARE,
    )
    held_out_counts = {
        label: test_counts[label] + validation_counts[label] for label in counts
    }
    return tuple(
        [_Cutoff(split_no, label, rank) for label, rank in ranks.items() if rank]
        for ranks in (test_counts, held_out_counts)
    )


def _allocate_quotas(counts: Mapping[int, int], share: Fraction) -> dict[int, int]:
    """Allocate ``share`` of all rows, rounded up, across the labels using the largest remainder method."""
    total = sum(counts.values())
    sample_size = ceil(share * total)
    exact_quotas = {
        label: Fraction(sample_size * count, total or 1)
        for label, count in counts.items()
    }
    labels_to_round_up = sorted(
        exact_quotas, key=lambda label: -(exact_quotas[label] % 1)
    )[: sample_size - sum(map(floor, exact_quotas.values()))]
    return {
        label: floor(quota) + (label in labels_to_round_up)
        for label, quota in exact_quotas.items()
    }


def _build_histograms(hashes_df: DataFrame, shift: int) -> _Histograms:
    """Build a histogram of hash prefixes for each split and label, with bins in ascending order."""
    prefixes_df = hashes_df.selectExpr(
        "split_no", "label", f"shiftright(draw, {shift}) AS leading_bits"
    )
    bin_counts = prefixes_df.groupBy(prefixes_df.columns).count().collect()
    if any(row.label is None for row in bin_counts):
        raise InputError("rows without a label cannot be split")
    histograms = defaultdict(list)
    for split_no, label, *bin_fields in sorted(bin_counts):
        histograms[split_no, label].append(_HistogramBin(*bin_fields))
    return histograms


def _find_upper_bounds(
    hashes_df: DataFrame, coarse_histograms: _Histograms, cutoffs: set[_Cutoff]
) -> dict[_Cutoff, int]:
    """Find, for each cutoff, an inclusive upper bound that covers exactly ``rank`` hashes.

    A search ends when its rank is the last one in a bin; otherwise the next pass subdivides that bin.
    """
    bounds = {}
    searches = {
        cutoff: _find_bin_for_rank(
            coarse_histograms[cutoff.split_no, cutoff.label], cutoff.rank
        )
        for cutoff in cutoffs
    }
    for shift, next_shift in zip(
        _HISTOGRAM_SHIFTS, (*_HISTOGRAM_SHIFTS[1:], None), strict=True
    ):
        bounds |= {
            cutoff: ((bin_.leading_bits + 1) << shift) - 1
            for cutoff, (bin_, _) in searches.items()
        }
        searches = {
            cutoff: (bin_, rank)
            for cutoff, (bin_, rank) in searches.items()
            if rank < bin_.size
        }
        if not searches or next_shift is None:
            break
        pending_prefixes = ", ".join(
            str(bin_.leading_bits) for bin_, _ in searches.values()
        )
        refined_histograms = _build_histograms(
            hashes_df.filter(f"shiftright(draw, {shift}) IN ({pending_prefixes})"),
            next_shift,
        )
        for cutoff, (bin_, rank) in searches.items():
            refined_bins = refined_histograms[cutoff.split_no, cutoff.label]
            child_bins = [
                candidate
                for candidate in refined_bins
                if candidate.leading_bits >> (shift - next_shift) == bin_.leading_bits
            ]
            searches[cutoff] = _find_bin_for_rank(child_bins, rank)
    return bounds


def _find_bin_for_rank(
    bins: Sequence[_HistogramBin], rank: int
) -> tuple[_HistogramBin, int]:
    """Return the bin that contains ``rank`` and the relative rank within that bin."""
    for bin_ in bins:
        if rank <= bin_.size:
            return bin_, rank
        rank -= bin_.size
    raise InputError("the rows changed while they were being split")
