"""Default parameters for the named queries."""

from __future__ import annotations

from datetime import date

from cashtide.operators.features import Vocabulary

# Codes that get feature columns in queries whose schema must be independent of the dictionaries.
VOCABULARY = Vocabulary(
    types=("adj", "atm", "chq", "dbt", "fee", "hld", "pos", "rfd", "tri", "tro", "wag"),
    mcc_groups=tuple(range(1, 13)),
)

# The last month of the history, used for scoring, sampling and as the holdout month.
SCORING_MONTH = date(2016, 7, 1)
FORECAST_FROM_MONTH = date(2016, 6, 1)
RETRAINING_MONTHS = (date(2016, 5, 1), date(2016, 6, 1), date(2016, 7, 1))
VALIDATION_MONTHS = (date(2016, 6, 1), date(2016, 7, 1))
RESTATEMENT_CUT_OFF = date(2016, 7, 31)

# Scoring schedules to compare, each given as the number of months between runs.
REFRESH_SCHEDULES = (1, 2, 3)

SAMPLE_SEED = 42
EXTRACT_SAMPLE_SIZE = 200
TRAJECTORY_SAMPLE_SIZE = 50

# Target number of micro-batches when replaying a table as a stream. Batch size is also capped in
# bytes, so a large table needs more batches.
REPLAY_BATCHES = 3
