"""Host-name rules: labels, tokens and top-level domains.

A host is split on dots with no lower-casing and no public-suffix logic, so that the
rules stay cheap, exact and reproducible in any SQL engine:

* tokens are all labels except the last: ``mail.news.ru`` gives ``mail``, ``news``;
  ``a.ru.`` gives ``a``, ``ru``; a dotless host gives none; ``.ru`` gives ``''``.
* the TLD is a dot plus the last label: ``a.ru`` gives ``.ru``, ``a.ru.`` gives ``.``
  and ``localhost`` gives ``.localhost``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def host_labels(host) -> Column:
    """All dot-separated labels of a host, empty labels kept; null for a null host."""
    return F.split(_col(host), r"\.", -1)


def host_tokens(host) -> Column:
    """Every label but the last, exactly as written; an empty array for a dotless host."""
    labels = host_labels(host)
    return F.slice(labels, 1, F.size(labels) - 1)


def tld_of(host) -> Column:
    """``'.'`` followed by the text after the last dot (the whole host if it has none)."""
    return F.concat(F.lit("."), F.element_at(host_labels(host), -1))


#: characters stripped from a raw known-domain line: blanks, quotes, commas, direction marks
TLD_LINE_JUNK = r"[ \t'\x{200E}\x{200F},]"


def tld_line_clean(line) -> Column:
    """A raw list line such as ``  '.ru',`` reduced to ``.ru``; other characters are kept."""
    return F.regexp_replace(_col(line), TLD_LINE_JUNK, "")
