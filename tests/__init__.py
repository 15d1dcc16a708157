"""Pin the run date for all tests to the snapshot date of the sample tables."""

import os

from consort.settings import RUN_DATE_VARIABLE

os.environ[RUN_DATE_VARIABLE] = "2024-02-09"
