"""Multi-touch attribution and customer-journey analytics on Spark.

From ad impression, click and on-site activity logs the library selects a
study cohort, labels every touch with a channel and sub-channel, builds each
user's journey up to their first conversion, fits a logistic model with
non-negative slopes and shares every conversion among the touches before it.
It also reports on reach, paths, frequency, timing and media cost and
compares the result with last-click attribution.

Every step is a DataFrame-in, DataFrame-out function; the packages are

* ``sources``   - declared schemas, readers, cleaning of side files, writers
* ``functions`` - column expressions shared by the operators
* ``operators`` - cohorts, channel mapping, journeys, sampling, features,
                  the model, attribution, reports, paths and dashboard data
* ``plans``     - a ``Study`` that wires the operators for one configuration,
                  and the end-to-end jobs
* ``streaming`` - Structured Streaming forms of log ingestion and volumes
"""

from pathcredit.config import Conditions, Periods, StudyConfig

__all__ = ["Conditions", "Periods", "StudyConfig"]
