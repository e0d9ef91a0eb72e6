"""Substitutes for personal values that keep joins and counts but can't be traced back without a secret."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import quote_identifier

ROUNDS = 10


def keyed_hash(secret: str, purpose: str, value: Column) -> Column:
    """64 hexadecimal digits that depend on the secret, the purpose and the value; NULL stays NULL.

    The secret is hashed in twice, so that a hash can't be extended to that of a longer value.
    """
    inner = F.sha2(F.concat(F.lit(f"{secret}:{purpose}:"), value), 256)
    return F.sha2(F.concat(F.lit(f"{secret}:"), inner), 256)


def masked_text(secret: str, column: str) -> Column:
    """A text column with each value, the empty one too, replaced by its keyed hash."""
    return keyed_hash(secret, column, F.col(quote_identifier(column)))


class IdMask:
    """Replaces whole numbers from ``low`` to ``high`` by different ones above ``high``.

    The numbers are shuffled by a Feistel network: each round changes one half of a
    number's bits by a keyed hash of the other half.  That is always reversible, so no
    two ids get the same substitute, and needs neither a lookup table nor a join.
    """

    def __init__(self, secret: str, purpose: str, low: int, high: int):
        self.secret, self.purpose, self.low, self.high = secret, purpose, low, high
        # Room for 32 bits at least, so that substitutes don't show how many ids there are.
        self.half = max(16, ((high - low).bit_length() + 1) // 2)
        if high + (1 << 2 * self.half) >= 1 << 63:
            raise ValueError(f"ids from {low} to {high} leave no room for substitutes in 64 bits")

    def __call__(self, column: str) -> Column:
        """The substitutes of a bigint column; NULL stays NULL."""
        mask = (1 << self.half) - 1
        number = F.col(quote_identifier(column)) - F.lit(self.low)
        halves = F.struct(F.shiftright(number, self.half).alias("left"), number.bitwiseAND(F.lit(mask)).alias("right"))

        def turn(state: Column, round_: Column) -> Column:
            digits = keyed_hash(self.secret, self.purpose, F.concat_ws(":", round_, state["right"]))
            change = F.conv(F.substring(digits, 1, 12), 16, 10).cast("bigint").bitwiseAND(F.lit(mask))
            return F.struct(state["right"].alias("left"), state["left"].bitwiseXOR(change).alias("right"))

        # reduce binds each round's halves to a variable, so the expression doesn't grow with every round.
        rounds = F.array(*[F.lit(i) for i in range(ROUNDS)])
        mixed = F.reduce(rounds, halves, turn, lambda s: F.shiftleft(s["left"], self.half).bitwiseOR(s["right"]))
        return F.when(number.isNotNull(), mixed + F.lit(self.high + 1))
