"""spreadbook: a Spark-native lake for sports results and bookmaker odds.

Landed score pages, event listings and odds snapshots become Bronze, Silver and
Gold tables; games are linked across sources by kickoff time and team alias;
lines are looked up as of chosen times before kickoff; team form features use
only earlier games; and a season-validated cover classifier is fitted and
evaluated.  Every step is a DataFrame or MLlib operation.
"""

from spreadbook.config import LakeConfig, DEFAULT_CONFIG

__all__ = ["LakeConfig", "DEFAULT_CONFIG"]
