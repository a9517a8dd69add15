"""Compact fingerprints whose agreement estimates how many word shingles two texts share.

This is one-permutation MinHash (Li, Owen and Zhang, 2012): every shingle is hashed once, the hash's top bits choose a
bin, and each bin keeps its least hash. An empty bin borrows from the first filled one along a probe sequence of its
own (optimal densification; Shrivastava, 2017). Only the low bits of each bin are stored, and the estimate discounts the
matches that they produce by chance (Li and König, 2010). It all happens within the row, in built-in expressions.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    bit_count,
    coalesce,
    get,
    greatest,
    lit,
    lower,
    lpad,
    map_from_arrays,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from cabstand.llm.columns import let, shingle_hashes, split_words

_DIRECT_PROBES = 8


@dataclass(frozen=True)
class OnePermutationMinHash:
    """A fingerprint scheme of `bins` times `bits` bits. Only fingerprints of the same scheme can be compared."""

    bins: int = 128
    bits: int = 8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bins < 2
            or self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8, 16, 32)
        ):
            raise ValueError(
                "bins and bits must be powers of two, with 2 or more bins and at most 32 bits"
            )
        if self.bins * self.bits % 64 or self.shingle_words < 1:
            raise ValueError(
                "bins times bits must be a multiple of 64, and a shingle needs a word"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """The fingerprint of a whole text, packed into an array of longs.

        Case and the kind of white space do not matter. A text shorter than a shingle is one shingle; so null, empty
        and blank texts share one fingerprint. The work for n words grows as n log n.
        """
        hashes = sort_array(
            shingle_hashes(split_words(lower(text)), self.shingle_words)
        )
        return let(let(let(hashes, self._least_per_bin), self._densified), self._packed)

    def likeness(self, first: Column, second: Column) -> Column:
        """The estimated Jaccard similarity, from 0 to 1, of the shingles behind two fingerprints; null if one is."""
        lowest_bits = sum(1 << place for place in range(0, 64, self.bits))
        mask = lit(lowest_bits if self.bits > 1 else -1).cast("long")
        differences = zip_with(first, second, lambda one, other: one.bitwiseXOR(other))

        def count_unequal(total: Column, difference: Column) -> Column:
            shifted = (
                shiftrightunsigned(difference, place) for place in range(self.bits)
            )
            return total + bit_count(
                reduce(lambda one, other: one.bitwiseOR(other), shifted).bitwiseAND(
                    mask
                )
            )

        agreement = 1 - aggregate(differences, lit(0), count_unequal) / self.bins
        chance = 0.5**self.bits
        corrected = greatest((agreement - chance) / (1 - chance), lit(0.0))
        return when(first.isNotNull() & second.isNotNull(), corrected)

    def _bin(self, value: Column) -> Column:
        """Bins follow the order of the signed hashes, so sorted hashes come bin by bin."""
        return (shiftright(value, 65 - self.bins.bit_length()) + self.bins // 2).cast(
            "int"
        )

    def _least_per_bin(self, ascending: Column) -> Column:
        def opens_bin(value: Column, place: Column) -> Column:
            changed = shiftrightunsigned(
                value.bitwiseXOR(get(ascending, place - 1)), 65 - self.bins.bit_length()
            )
            return ~changed.eqNullSafe(0)

        return F.filter(ascending, opens_bin)

    def _densified(self, least: Column) -> Column:
        """A value for every bin.

        A bin's probe sequence is a few independent draws followed by all bins in an order hashed for it. The first
        filled bin of that order is found among the filled bins alone, so the search always ends, and soon. What is
        borrowed is hashed with the bin's number, so that low bits agree by chance independently in every bin.
        """
        numbers = sequence(lit(0), lit(self.bins - 1))
        by_bin = map_from_arrays(
            transform(least, lambda value: self._bin(value)), least
        )
        sparse = let(
            by_bin,
            lambda filled: transform(
                numbers, lambda number: try_element_at(filled, number)
            ),
        )

        def borrowed(values: Column, number: Column) -> Column:
            draws = (
                F.hash(number, lit(attempt)).bitwiseAND(self.bins - 1)
                for attempt in range(_DIRECT_PROBES)
            )
            turns = transform(
                least,
                lambda held: struct(
                    xxhash64(number, self._bin(held)), held.alias("value")
                ),
            )
            return xxhash64(
                coalesce(*(values[draw] for draw in draws), array_min(turns).value),
                number,
            )

        return let(
            sparse,
            lambda values: transform(
                values, lambda own, at: coalesce(own, borrowed(values, at))
            ),
        )

    def _packed(self, values: Column) -> Column:
        per_long = 64 // self.bits

        def pack(first: Column) -> Column:
            low_bits = (
                values[first + place].bitwiseAND((1 << self.bits) - 1)
                for place in range(per_long)
            )
            return reduce(
                operator.add,
                (
                    shiftleft(low, place * self.bits)
                    for place, low in enumerate(low_bits)
                ),
            )

        return transform(sequence(lit(0), lit(self.bins - 1), lit(per_long)), pack)


def add_fingerprints(
    docs: DataFrame, scheme: OnePermutationMinHash = OnePermutationMinHash()
) -> DataFrame:
    """Add the `fingerprint` of each row's `text`, without a shuffle.

    Null counts as empty, and equal texts and repeated rows get equal fingerprints. Other columns pass through, nulls
    included, except that `fingerprint` is replaced. No rows give no rows.
    """
    return docs.withColumn("fingerprint", scheme.fingerprint("text"))


def as_hex(fingerprint: Column) -> Column:
    """A fingerprint as lowercase hexadecimal digits, 16 for each long."""
    return lower(
        array_join(transform(fingerprint, lambda part: lpad(F.hex(part), 16, "0")), "")
    )
