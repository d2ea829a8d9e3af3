"""Fixed business rules of the loyalty segmentation job.

All thresholds, band edges and label strings live here so that the operators
stay free of magic values.  The label strings are the ones the retail chain's
reports use; they are compared and written exactly as given (case, blanks and
the Cyrillic letters included).
"""

from __future__ import annotations

from dataclasses import dataclass

# Receipt type values, compared as exact text ('продажа ' is not a sale).
SALE = "Продажа"
RETURN = "Возврат"
CANCEL = "Отмена"
RECEIPT_TYPES = (SALE, RETURN, CANCEL)

# Placeholder that the members and catalogue exports write for an unknown value.
NULL_MARKER = "-"

# Separator of the category path and of the visit key.
PATH_SEPARATOR = " - "

# Factor of the mean-normalised score: norm(x) = 2 * x / mean(x).
NORM_FACTOR = 2.0


@dataclass(frozen=True)
class Bands:
    """Ordered inclusive upper edges with their labels.

    A value v takes the first band whose range holds it: band 1 is
    [0, edges[0]], band i is [edges[i-2], edges[i-1]], and the last label
    applies above the last edge.  A value on an edge therefore takes the lower
    band, and a negative or NULL value takes ``missing``.
    """

    edges: tuple[float, ...]
    labels: tuple[str, ...]
    missing: str = ""

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.edges) + 1:
            raise ValueError("bands need one more label than edges")


# Customer value segments by group_coeff: edges 3, 5, 7, 10, 20.
CUSTOMER_SEGMENT_LABELS = (
    "1 Разовые/низ чек",
    "2 Редкие/ низ чек",
    "3 Умеренные",
    "4 Частые/ выс чек",
    "5 Постоянные",
    "6 Лояльные/ выс чек",
)
CUSTOMER_SEGMENTS = Bands((3.0, 5.0, 7.0, 10.0, 20.0), CUSTOMER_SEGMENT_LABELS)
LOYAL_SEGMENT = CUSTOMER_SEGMENT_LABELS[5]

# Product popularity ranks by summ_coeff: edges 0.3, 1, 3, 7, 15, 50.
PRODUCT_RANKS = Bands((0.3, 1.0, 3.0, 7.0, 15.0, 50.0), ("1", "2", "3", "4", "5", "6", "7"))
# Rank names; ranks 1 and 2 share 'Т1' spelt with the Cyrillic letter U+0422,
# the other names use the Latin 'T'.
PRODUCT_RANK_NAMES = Bands(
    PRODUCT_RANKS.edges, ("Т1", "Т1", "T2", "T5", "T10", "T50", "T50+")
)

# Segment affinity ranks by summ_cluster_coeff: edges 1, 2, 3, 5, 10, 50.
AFFINITY_RANKS = Bands((1.0, 2.0, 3.0, 5.0, 10.0, 50.0), ("1", "2", "3", "4", "5", "6", "7"))

# Product price tiers by price_kg_coeff: edges 1.7, 2.6, 10.
TIER_LOW = "Низкий"
TIER_MIDDLE = "Средний"
TIER_HIGH = "Высокий"
TIER_MAXIMUM = "Максимальный"
PRICE_TIERS = Bands((1.7, 2.6, 10.0), (TIER_LOW, TIER_MIDDLE, TIER_HIGH, TIER_MAXIMUM))

# Level-3 category line counts that decide the benchmark level of a product:
# at least LEVEL3_MIN_LINES uses level 3, LEVEL2_MIN_LINES..LEVEL3_MIN_LINES-1
# uses level 2, anything else level 1.
LEVEL3_MIN_LINES = 7
LEVEL2_MIN_LINES = 3

# A customer is a low (or high) price shopper when more than this share of
# its lines is in the low (or high plus maximum) tier.
PRICE_SHARE_THRESHOLD = 0.35

# Number of customer value segments, and of per-segment affinity reports.
SEGMENT_COUNT = len(CUSTOMER_SEGMENT_LABELS)
