"""Addresses and defaults the jobs print; all are caller configuration.

The defaults describe the library deployment the sample tables come from:
its public catalogue and the day its snapshot was exported. The content provider's
addresses are in :mod:`shelfwise.functions.provider`.
"""

from __future__ import annotations

from datetime import date, datetime

# Public catalogue page of a title: this prefix followed by the bare record number.
CATALOGUE_RECORD_URL = "https://catalog.example.org/record/C__Rb"
# Catalogue home page, the link of every feed channel.
CATALOGUE_HOME_URL = "https://catalog.example.org"
# Name printed in feed channel titles.
LIBRARY_NAME = "the Library"

# Day the sample snapshot was exported; jobs are run for this day by default.
SNAPSHOT_DAY = date(2014, 6, 30)
# Cursor of the first hold-confirmation run on the sample snapshot.
FIRST_CURSOR = datetime(2014, 6, 23, 0, 0, 0)
# Years a title's publication date must mention to count as new.
NEW_TITLE_YEARS = (2013, 2014)
