"""Banded bit-parallel edit distance, and a cheap lower bound for it, as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodlake.functions.columns import bind_once

MAX_SUPPORTED_EDITS = 30


def banded_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the character-level Levenshtein distance, capped at `max_edits` + 1. Nulls propagate.

    One machine word holds the vertical deltas of the 2 * `max_edits` + 1 diagonals around the main
    diagonal, and advances one character at a time. This is the diagonal tiling of Hyyrö, "A
    Bit-Vector Algorithm for Computing Levenshtein and Damerau Edit Distances", 2003.
    """
    if not 0 <= max_edits <= MAX_SUPPORTED_EDITS:
        raise ValueError(f"max_edits must lie between 0 and {MAX_SUPPORTED_EDITS}")
    char_arrays = F.struct(
        _split_characters(left).alias("rows"), _split_characters(right).alias("columns")
    )
    distance = bind_once(
        char_arrays,
        lambda pair: _compute_banded_distance(pair.rows, pair.columns, max_edits),
    )
    length_diff = F.abs(F.length(left) - F.length(right))
    return (
        F.when(length_diff > max_edits, max_edits + 1)
        .when(length_diff <= max_edits, distance)
        .cast("int")
    )


def _split_characters(text: Column) -> Column:
    return F.array_remove(F.split(text, ""), "")


def _compute_banded_distance(
    left_chars: Column, right_chars: Column, max_edits: int
) -> Column:
    band_width = 2 * max_edits + 1
    band_mask = (1 << band_width) - 1
    upper_band_mask = (1 << max_edits) - 1
    length_diff = F.size(left_chars) - F.size(right_chars)

    def build_match_mask(char: Column, position: Column) -> Column:
        return sum(
            F.when(
                F.get(left_chars, position + (bit - max_edits)) == char, 1 << bit
            ).otherwise(0)
            for bit in reversed(range(band_width))
        ).cast("long")

    def make_state(vertical_pos: Column, vertical_neg: Column, edits: Column) -> Column:
        fields = {"rises": vertical_pos, "falls": vertical_neg, "edits": edits}
        return F.struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    def bitwise_nor(left: Column, right: Column) -> Column:
        return left.bitwiseOR(right).bitwiseXOR(band_mask)

    def update_state(state: Column, match_mask: Column) -> Column:
        vertical_pos = state.rises
        vertical_neg = state.falls
        carry_bits = (match_mask.bitwiseAND(vertical_pos) + vertical_pos).bitwiseXOR(
            vertical_pos
        )

        def advance_band(diagonal_zero: Column) -> Column:
            horizontal_pos = vertical_neg.bitwiseOR(
                bitwise_nor(diagonal_zero, vertical_pos)
            )
            horizontal_neg = diagonal_zero.bitwiseAND(vertical_pos)
            shifted_diagonal_zero = F.shiftright(diagonal_zero, 1)
            return make_state(
                horizontal_neg.bitwiseOR(
                    bitwise_nor(shifted_diagonal_zero, horizontal_pos)
                ),
                shifted_diagonal_zero.bitwiseAND(horizontal_pos),
                state.edits + 1 - F.getbit(diagonal_zero, length_diff + max_edits),
            )

        diagonal_zero_expr = (
            carry_bits.bitwiseOR(match_mask)
            .bitwiseOR(vertical_neg)
            .bitwiseAND(band_mask)
        )
        return bind_once(diagonal_zero_expr, advance_band)

    def update_if_within_limit(state: Column, position: Column) -> Column:
        next_state = bind_once(
            build_match_mask(F.get(right_chars, position), position),
            lambda mask: update_state(state, mask),
        )
        return F.when(state.edits > max_edits, state).otherwise(next_state)

    initial_state = make_state(
        F.lit(band_mask ^ upper_band_mask), F.lit(upper_band_mask), F.abs(length_diff)
    )
    positions = F.transform(right_chars, lambda _, i: i)
    return F.aggregate(
        positions, initial_state, update_if_within_limit, lambda state: state.edits
    )


def character_parity(text: Column) -> Column:
    """Return a bitmask over 64 character buckets, with a bit set where the bucket's count is odd.

    An edit flips at most two bits, so most pairs can be pruned without comparing their texts.
    """
    one = F.lit(1).cast("long")
    return F.aggregate(
        F.split(text, ""),
        F.lit(0).cast("long"),
        lambda acc, char: acc.bitwiseXOR(
            F.call_function("shiftleft", one, F.ascii(char))
        ),
    )
