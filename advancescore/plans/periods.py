"""Period layouts of the scoring jobs.

Three-period layout: ``_03`` is 2019-11, ``_02`` is 2019-12, ``_01`` is 2020-01 (latest).
Two-period (older) layout: unsuffixed is 2020-02, ``_01`` is 2020-01.
Month-granular extracts carry a month date; the loan history carries the
month-start timestamp, and only exact month starts belong to a period.
"""

THREE_MONTHS = {"03": "2019-11-01", "02": "2019-12-01", "01": "2020-01-01"}
THREE_MONTH_STARTS = {"03": "2019-11-01 00:00:00", "02": "2019-12-01 00:00:00", "01": "2020-01-01 00:00:00"}
TWO_MONTHS = {"": "2020-02-01", "01": "2020-01-01"}
TWO_MONTH_STARTS = {"": "2020-02-01 00:00:00", "01": "2020-01-01 00:00:00"}
