"""Jobs and reports, grouped by subject.

Every public report takes the DataFrames it needs and returns a lazy
DataFrame; a companion ``*_job(spark, data_dir)`` reads the landed feeds from
``data_dir`` and runs it.  Jobs that persist a layer write through
:class:`lakeshelf.sources.lake.Lake`.  Where a report's result can be stated
in SQL, a ``.sql`` file beside its module states it over the raw feed tables;
the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def statement(package: str, name: str) -> str:
    """Text of the SQL statement ``<name>.sql`` shipped in ``package``."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
