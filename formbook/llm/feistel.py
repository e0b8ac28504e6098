"""A keyed Feistel permutation of mixed-radix numerals, implemented as a column expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    conv,
    lit,
    pmod,
    sha2,
    size,
    substring,
    transform,
    when,
)

from formbook.llm.frames import let

ROUNDS = 10


def permute(
    symbols: Column, radices: Column, key: Column, inverse: bool = False
) -> Column:
    """Apply a keyed bijection to an array of integers, each less than its radix.

    The even and odd positions form the two Feistel halves. Each round adds a SHA-256 hash of the key, round number,
    position and other half to each symbol in one half, modulo its radix. This is invertible for any hash function, and
    the result always stays in the domain, so no cycle walking is needed.
    """

    def run_rounds(bound_radices: Column) -> Column:
        def apply_round(state: Column, round_num: Column) -> Column:
            other_half = F.filter(
                state, lambda _, index: (index + round_num) % 2 == 1
            ).cast("array<string>")

            def shift_symbol(symbol: Column, index: Column) -> Column:
                digest = sha2(
                    concat_ws(":", key, size(state), round_num, index, other_half), 256
                )
                shift = conv(substring(digest, 1, 15), 16, 10).cast("long")
                shifted = pmod(
                    symbol - shift if inverse else symbol + shift, bound_radices[index]
                )
                return when((index + round_num) % 2 == 0, shifted).otherwise(symbol)

            return transform(state, shift_symbol)

        round_nums = range(ROUNDS)[:: -1 if inverse else 1]
        return aggregate(
            lit(list(round_nums)), symbols.cast("array<long>"), apply_round
        )

    return let(radices, run_rounds)
