"""Anchor points for a similarity join of 64-bit fingerprints under Hamming distance.

The anchors are the codewords of a covering code, so every fingerprint has a home (nearest) anchor
within the covering radius. Any fingerprint within a threshold of it lies within radius plus
threshold of that anchor. Replicating each fingerprint to all anchors in that range ensures that
every close pair shares a home anchor as a join key (Afrati, Das Sarma, Menestrina, Parameswaran
and Ullman, "Fuzzy Joins Using MapReduce", ICDE 2012).

A code over all 64 bits would replicate each fingerprint to over 10,000 anchors for a threshold of
3. But one half of a close pair differs by at most half the threshold. So each half is covered
separately, by a Hamming code with radius 1 and 2^27 anchors, for a total replication factor of
about 17.
"""

from functools import reduce
from itertools import combinations
from operator import xor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HALF_BITS = 32
COVERING_RADIUS = 1


def assign_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return one ``(fingerprint, anchor, at_home)`` row per anchor assigned to a fingerprint.

    If two fingerprints differ in at most ``max_distance`` bits, one is assigned to a home anchor of
    the other. One direction is enough, so anchors greater than the home anchor are skipped.
    """
    # Tag the upper half with an extra high bit so that the two sets of anchors are disjoint.
    lower = F.col("fingerprint").bitwiseAND(2**HALF_BITS - 1)
    upper = F.shiftrightunsigned("fingerprint", HALF_BITS) + 2**HALF_BITS
    halves = fingerprints.select(
        "fingerprint", F.explode(F.array(lower, upper)).alias("half")
    )

    syndrome_table = flips_by_syndrome(COVERING_RADIUS + max_distance // 2)
    flip_masks = F.from_json(F.lit(str(syndrome_table)), "ARRAY<ARRAY<BIGINT>>")[
        _syndrome("half")
    ]
    anchor = F.col("half").bitwiseXOR(F.col("flip"))
    home_anchor = F.col("half").bitwiseXOR(F.col("flips")[0])
    return (
        halves.withColumn("flips", flip_masks)
        .withColumn("flip", F.explode("flips"))
        .filter(anchor <= home_anchor)
        .select(
            "fingerprint",
            anchor.alias("anchor"),
            (anchor == home_anchor).alias("at_home"),
        )
    )


def flips_by_syndrome(radius: int) -> list[list[int]]:
    """Return, per syndrome, the XOR masks of up to ``radius`` bits that map a word to an anchor.

    Masks are ordered nearest anchor first. A word's syndrome is the XOR of the positions of its
    set bits. Anchors have syndrome 0.
    """
    table = [[] for _ in range(HALF_BITS)]
    for distance in range(radius + 1):
        for positions in combinations(range(HALF_BITS), distance):
            table[reduce(xor, positions, 0)].append(
                sum(1 << position for position in positions)
            )
    return table


def _syndrome(col_name: str) -> Column:
    def parity(syndrome_bit: int) -> Column:
        mask = sum(
            1 << position for position in range(HALF_BITS) if position & syndrome_bit
        )
        return F.bit_count(F.col(col_name).bitwiseAND(mask)) % 2

    return sum(syndrome_bit * parity(syndrome_bit) for syndrome_bit in (1, 2, 4, 8, 16))
