"""Customer segmentation based on recency, frequency and monetary (RFM) scores from 1 to 5."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

SCORE_COLUMNS = ("r_score", "f_score", "m_score")
MAX_SCORE = 5

CHAMPIONS = "Champions"
NOT_SCORED = "Unknown"

# Each rule is a segment and its inclusive recency, frequency and monetary score ranges. The first match wins.
SEGMENT_RULES = (
    (CHAMPIONS, (4, 5), (4, 5), (1, 5)),
    ("Loyal Customers", (3, 5), (3, 5), (1, 5)),
    ("Recent Customers", (4, 5), (1, 2), (1, 5)),
    ("Potential Loyalist", (3, 5), (1, 5), (3, 5)),
    ("At Risk", (1, 2), (4, 5), (1, 5)),
    ("Cant Lose Them", (1, 1), (3, 5), (1, 5)),
    ("Hibernating", (1, 2), (1, 2), (1, 2)),
    ("Needs Attention", (1, 5), (1, 5), (1, 5)),
)


def rfm_segment() -> Column:
    """Return the segment matching a row's `r_score`, `f_score` and `m_score`."""
    r, f, m = (col(score_col) for score_col in SCORE_COLUMNS)
    return coalesce(
        *(
            when(
                r.between(*r_range) & f.between(*f_range) & m.between(*m_range), segment
            )
            for segment, r_range, f_range, m_range in SEGMENT_RULES
        )
    )
