"""Addresses of the content provider's covers and summaries, as templates.

A template has ``{id}`` where the identifier goes, also inside the path, as in
``https://provider.example/{id}/mc.gif?client=library``. Identifiers are inserted as they are, unescaped.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column
from pyspark.sql import functions as F

PLACE = "{id}"


@dataclass(frozen=True)
class ProviderAddresses:
    """Where small covers, medium covers and summary documents are, by ISBN and by UPC.

    ``page`` are two parts of an address: what to replace in that of a summary document, and with what, to
    get the page that readers see.
    """

    small_isbn: str = "https://covers.example.net/sc.gif?isbn={id}"
    small_upc: str = "https://covers.example.net/sc.gif?upc={id}"
    medium_isbn: str = "https://covers.example.net/mc.gif?isbn={id}"
    medium_upc: str = "https://covers.example.net/mc.gif?upc={id}"
    summary_isbn: str = "https://covers.example.net/summary.xml?isbn={id}"
    summary_upc: str = "https://covers.example.net/summary.xml?upc={id}"
    page: tuple[str, str] = ("summary.xml", "summary.html")

    def __post_init__(self):
        for field in fields(self):
            if field.name != "page" and getattr(self, field.name).count(PLACE) != 1:
                raise ValueError(f"{field.name} must hold {PLACE} once: {getattr(self, field.name)}")

    def url(self, name: str, identifier: Column) -> Column:
        """The address by one of the templates; NULL for a NULL identifier."""
        before, after = getattr(self, name).split(PLACE)
        return F.concat(F.lit(before), identifier, F.lit(after))

    def summary_page(self, url: Column) -> Column:
        """The page that readers see, from the address of a summary document."""
        return F.replace(url, *map(F.lit, self.page))
