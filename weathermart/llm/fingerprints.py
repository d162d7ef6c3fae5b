"""Document fingerprints by one-permutation MinHash, in built-in expressions only.

Each shingle is hashed once. The hash's leading bits choose a bin, and every bin keeps its lowest hash (Li, Owen and
Zhang, 2012). An empty bin copies the first filled one on a random probe sequence of its own (Shrivastava, "Optimal
Densification", 2017). Only the lowest bits of each bin are stored (Li and König, "b-Bit Minwise Hashing", 2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weathermart.llm.expressions import let

_WORD_BITS = 32
_WORD_DIGITS = _WORD_BITS // 4
_DIRECT_PROBES = 12


@dataclass(frozen=True)
class MinHash:
    """Fingerprints of ``bins`` values of ``bits`` bits, over shingles of ``words`` lower-cased words.

    A shorter text is one shingle. All texts without words, and null, share one fingerprint.
    """

    bins: int = 256
    bits: int = 4
    words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8, 16)
            or self.bins * self.bits < _WORD_BITS
        ):
            raise ValueError(
                "bins must be a power of two and bits 1, 2, 4, 8 or 16, with 32 bits or more in all"
            )

    def fingerprint(self, text: Column) -> Column:
        """The fingerprint of the whole text, as ``bins * bits / 4`` hexadecimal digits."""
        return let(
            self._densified(self._bin_minima(self.shingle_hashes(text))), self._packed
        )

    def similarity(self, one: Column, other: Column) -> Column:
        """An estimate, from 0 to 1, of the Jaccard similarity of two fingerprints' texts. Null if either is null.

        Different minima still agree in their stored bits once in ``2 ** bits`` times, and that share is taken out.
        """
        first_bits = sum(1 << place for place in range(0, _WORD_BITS, self.bits))

        def differing(start: Column) -> Column:
            left, right = (
                F.conv(F.substring(side, start, _WORD_DIGITS), 16, 10).cast("long")
                for side in (one, other)
            )
            return let(
                left.bitwiseXOR(right),
                lambda bits: F.bit_count(any_per_bin(bits).bitwiseAND(first_bits)),
            )

        def any_per_bin(bits: Column) -> Column:
            return reduce(
                lambda found, shift: found.bitwiseOR(F.shiftright(bits, shift)),
                range(1, self.bits),
                bits,
            )

        starts = F.sequence(
            F.lit(1), F.lit(self.bins * self.bits // 4), F.lit(_WORD_DIGITS)
        )
        agreement = (
            1
            - F.aggregate(
                starts, F.lit(0), lambda total, start: total + differing(start)
            )
            / self.bins
        )
        by_chance = 2.0**-self.bits
        return let(
            (agreement - by_chance) / (1 - by_chance),
            lambda found: F.when(found < 0, 0.0).otherwise(found),
        )

    def shingle_hashes(self, text: Column) -> Column:
        """A 64-bit hash for every shingle of the text."""

        def hashes(words: Column) -> Column:
            starts = F.sequence(
                F.lit(0), F.greatest(F.size(words) - self.words, F.lit(0))
            )
            return F.transform(
                starts,
                lambda at: F.xxhash64(
                    *(F.get(words, at + step) for step in range(self.words))
                ),
            )

        return let(
            F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), ""),
            hashes,
        )

    def _bin(self, hashed: Column) -> Column:
        """Bins are numbered from 0 in the order of their hashes."""
        return (
            F.shiftright(hashed, 65 - self.bins.bit_length()) + self.bins // 2
        ).cast("int")

    def _bin_minima(self, hashes: Column) -> Column:
        """The lowest hash of every filled bin, in order."""

        def firsts(ascending: Column) -> Column:
            return F.filter(
                ascending,
                lambda own, at: ~self._bin(own).eqNullSafe(
                    self._bin(F.get(ascending, at - 1))
                ),
            )

        return let(F.sort_array(hashes), firsts)

    def _densified(self, minima: Column) -> Column:
        """A value for every bin.

        A borrowed value is hashed again with its new bin. Otherwise all copies of it would agree with another text's
        by one single accident of the stored bits, and two unrelated short texts could look the same.
        """

        def spread(filled: Column) -> Column:
            def after_gap(own: Column, at: Column) -> Column:
                gap = self._bin(own) - F.coalesce(
                    self._bin(F.get(filled, at - 1)) + 1, F.lit(0)
                )
                return F.concat(
                    F.array_repeat(F.lit(None).cast("long"), gap), F.array(own)
                )

            return F.flatten(F.transform(filled, after_gap))

        def value(number: Column, by_bin: Column, filled: Column) -> Column:
            probes = (
                F.get(by_bin, self._bin(F.xxhash64(number, F.lit(turn))))
                for turn in range(_DIRECT_PROBES)
            )
            # The rest of the sequence visits all bins in the order of a hash, so its first hit is found without a loop.
            turns = F.transform(
                filled,
                lambda own: F.struct(
                    F.xxhash64(number, F.lit(-1), self._bin(own)), own.alias("value")
                ),
            )
            borrowed = F.coalesce(*probes, F.array_min(turns)["value"])
            return F.coalesce(F.get(by_bin, number), F.xxhash64(borrowed, number))

        def values(filled: Column) -> Column:
            numbers = F.sequence(F.lit(0), F.lit(self.bins - 1))
            return let(
                spread(filled),
                lambda by_bin: F.transform(
                    numbers, lambda at: value(at, by_bin, filled)
                ),
            )

        return let(minima, values)

    def _packed(self, values: Column) -> Column:
        per_word = _WORD_BITS // self.bits
        low_bits = (1 << self.bits) - 1

        def word(start: Column) -> Column:
            packed = F.aggregate(
                F.slice(values, start, per_word),
                F.lit(0).cast("long"),
                lambda bits, value: F.shiftleft(bits, self.bits).bitwiseOR(
                    value.bitwiseAND(low_bits)
                ),
            )
            return F.lpad(F.hex(packed), _WORD_DIGITS, "0")

        return F.lower(
            F.array_join(
                F.transform(
                    F.sequence(F.lit(1), F.lit(self.bins), F.lit(per_word)), word
                ),
                "",
            )
        )


def with_fingerprints(docs: DataFrame, sketch: MinHash = MinHash()) -> DataFrame:
    """Add the ``fingerprint`` of every ``text``. Each row is handled on its own, so nothing is shuffled."""
    return docs.withColumn("fingerprint", sketch.fingerprint(F.col("text")))
