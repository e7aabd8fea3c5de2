"""Column expressions for file paths. Matching is case-sensitive and paths are not URL-decoded."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# File extensions supported for conversion.
WORKBOOK_EXTENSIONS = (".xlsx", ".xlsm", ".xls")


def has_workbook_extension(path: str = "path") -> Column:
    """Check whether the path ends with a supported lowercase workbook extension."""
    return F.expr(
        " OR ".join(f"endswith({path}, '{ext}')" for ext in WORKBOOK_EXTENSIONS)
    )


def is_hidden(path: str = "path") -> Column:
    """Check whether the file name or any parent directory name starts with ``.`` or ``_``."""
    return F.expr(f"{path} RLIKE '(^|/)[._]'")


def is_workbook_file() -> Column:
    """Check ``path`` and ``length`` for a non-empty, non-hidden workbook that folder jobs ingest."""
    return has_workbook_extension() & F.expr("length > 0") & ~is_hidden()


def extract_volume(path: str = "path") -> Column:
    """Extract the volume name from ``file:/Volumes/<catalog>/<schema>/<volume>/...``.

    Shorter paths yield an empty string.
    """
    return F.expr(
        f"substring_index(substring_index({path} || '////', '/', 5), '/', -1)"
    )


def local_path(path: Column | str = "path") -> Column:
    """Strip a leading ``file:`` scheme from the path. Other schemes are preserved."""
    return F.regexp_replace(path, "^file:/*", "/")


def flat_pdf_name(path: str = "path") -> Column:
    """Map ``sub/a.b.xlsx`` to ``a.b.pdf``. Same-named files in different directories collide."""
    return F.expr(
        rf"regexp_replace(substring_index({path}, '/', -1), r'\.[^.]*\z', '') || '.pdf'"
    )


def mirrored_pdf_name(path: str = "path") -> Column:
    """``file:/sub/a.xlsx`` gives ``sub/a.xlsx.pdf``, so no two files share a PDF."""
    return F.expr(
        f"regexp_replace({path}, '^(file:|[a-z][a-z0-9+.-]*:/)?/*', '') || '.pdf'"
    )


def file_id() -> Column:
    """Compute a file version ID: the MD5 of ``modification_time`` and ``path`` joined by ``|``."""
    return F.expr("md5(string(modification_time) || '|' || path)")
