"""Column expressions shared by the jobs: ids, epochs, local time, labels and audience filters.

Every function returns a native ``Column`` so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Epoch values below this are seconds; larger values are milliseconds.
EPOCH_SECONDS_LIMIT = 15_000_000_000

# The app's local zone.
LOCAL_ZONE = "+05:30"

# Spellings of the Hindi tenant; English is any other non-null tenant.
HINDI_TENANTS = ("hi", "HINDI", "Hindi", "hindi")

# Sibling apps that the exclusion filter drops.
SIBLING_APPS = ("lite", "clip")

# Upper-cased app names the allow-list keeps: missing, unknown and the main app.
MAIN_APP_NAMES = ("", "UNKNOWN", "TIDINGS")

# Placeholder device ids that stand for "no user".
PLACEHOLDER_USERS = ("", "000000000000000", "00000000", "00000000-0000-0000-0000-000000000000")

# Category synonyms merged by category cleaning (raw piece -> canonical name).
CATEGORY_ALIASES = {
    "tech": "technology",
    "sport": "sports",
    "start_up": "startup",
    "startup": "startup",
    "biz": "business",
    "bollywood": "entertainment",
    "auto_mobile": "automobile",
}

# Feeds whose label is their own name, when written exactly or all in lower case.
NAMED_FEEDS = ("My Feed", "All News", "Unread", "Top Stories", "Trending", "Bookmark")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def root_id(c: str | Column) -> Column:
    """Root of an item id: the text before the first '-'."""
    return F.substring_index(col(c), "-", 1)


def variant_id(c: str | Column, n: int = 1) -> Column:
    """The reverse of ``root_id``: the root with a variant number appended."""
    return F.concat(col(c), F.lit(f"-{n}"))


def epoch_ms(c: str | Column) -> Column:
    """Mixed epoch seconds or milliseconds, as milliseconds."""
    x = col(c)
    return F.when(x < EPOCH_SECONDS_LIMIT, x * 1000).otherwise(x)


def epoch_ts(c: str | Column) -> Column:
    """Mixed epoch seconds or milliseconds, as a timestamp."""
    return F.timestamp_millis(epoch_ms(c))


def epoch_day_label(c: str | Column) -> Column:
    """UTC day of a mixed epoch as 'yyyy/MM/dd'; null gives '1970/01/01'."""
    return F.coalesce(F.date_format(epoch_ts(c), "yyyy/MM/dd"), F.lit("1970/01/01"))


def epoch_month_label(c: str | Column) -> Column:
    """UTC month of a mixed epoch as 'yyyy/MM'; null gives '1970/01'."""
    return F.coalesce(F.date_format(epoch_ts(c), "yyyy/MM"), F.lit("1970/01"))


def local_time(ts: str | Column, zone: str = LOCAL_ZONE) -> Column:
    """Wall-clock time in ``zone`` of a UTC timestamp."""
    return F.from_utc_timestamp(col(ts), zone)


def local_date(ts: str | Column, zone: str = LOCAL_ZONE) -> Column:
    return F.to_date(local_time(ts, zone))


def local_midnight_utc(day: str, zone: str = LOCAL_ZONE) -> Column:
    """The UTC instant of local midnight starting ``day`` (a 'yyyy-MM-dd' string)."""
    return F.to_utc_timestamp(F.lit(day).cast("timestamp"), zone)


def day_diff(y: str | Column, x: str | Column) -> Column:
    """Days from date ``x`` to date ``y``."""
    return F.datediff(col(y), col(x))


def month_diff(y_ms: str | Column, x_ms: str | Column) -> Column:
    """Millisecond difference expressed in 30-day months, as a double."""
    return (col(y_ms) - col(x_ms)).cast("double") / F.lit(30 * 24 * 3600 * 1000.0)


def calendar_columns(ts: Column, zone: str = LOCAL_ZONE, weekend_days: Iterable[int] = (6, 7)) -> dict[str, Column]:
    """Local hour, weekday (Sunday = 1), weekend flag and quarter of day.

    The default weekend is days 6 and 7 of that numbering, i.e. Friday and Saturday.
    """
    local = local_time(ts, zone)
    dow = F.dayofweek(local)
    hour = F.hour(local)
    return {
        "hour": hour.cast("int"),
        "day_of_week": dow.cast("int"),
        "weekend": F.when(dow.isin(list(weekend_days)), 1).otherwise(0).cast("int"),
        "quarter": F.floor(hour / 6).cast("int"),
    }


def feed_label(event: str | Column, feed: str | Column) -> Column:
    """Normalise the feed of a view to the export's label set."""
    e, f = col(event), col(feed)
    label = F.when(e == "Deck Card View", F.lit("Deck")).when(
        f.isNull() | F.upper(f).isin("NULL", "", "UNKNOWN"), F.lit("Unknown")
    )
    for name in NAMED_FEEDS:
        label = label.when((f == name) | (f == name.lower()), F.lit(name))
    return label.when(f == "Bookmarks", F.lit("Bookmarks")).otherwise(F.lit("Others"))


def clean_category_pieces(raw: str | Column, aliases: Mapping[str, str] | None = None) -> Column:
    """Array of canonical category names from raw category text.

    Spaces are removed, '-' becomes '_', the text is split on commas, each piece is
    lower-cased and mapped through ``aliases``.
    """
    aliases = CATEGORY_ALIASES if aliases is None else aliases
    squeezed = F.regexp_replace(F.regexp_replace(col(raw), " ", ""), "-", "_")
    pieces = F.split(squeezed, ",")
    if not aliases:
        return F.transform(pieces, lambda p: F.lower(p))
    alias_map = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
    return F.transform(pieces, lambda p: F.coalesce(F.element_at(alias_map, F.lower(p)), F.lower(p)))


def squeeze_category(c: str | Column) -> Column:
    """Content category with spaces removed and '-' replaced by '_' (case kept)."""
    return F.regexp_replace(F.regexp_replace(col(c), " ", ""), "-", "_")


def duration_seconds(s: str | Column) -> Column:
    """Video length written as 'm:ss' or as seconds; blank or unparseable gives null."""
    x = col(s)
    parts = F.split(x, ":", 2)
    minutes = F.get(parts, 0).try_cast("int")
    seconds = F.get(parts, 1).try_cast("int")
    return (
        F.when(x.isNull() | (F.trim(x) == ""), F.lit(None).cast("double"))
        .when(F.instr(x, ":") > 0, (minutes * 60 + seconds).cast("double"))
        .otherwise(x.try_cast("double"))
    )


def blank_to_null(c: str | Column) -> Column:
    x = col(c)
    return F.when(F.trim(x) == "", F.lit(None)).otherwise(x)


def first_non_blank(*cols: str | Column) -> Column:
    """The first argument that is neither null nor blank."""
    return F.coalesce(*[blank_to_null(c) for c in cols])


def null_count(cols: Iterable[str | Column]) -> Column:
    """Number of null fields among ``cols`` (NaN is not null)."""
    terms = [col(c).isNull().cast("int") for c in cols]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def divide_maps(a: str | Column, b: str | Column, eps: float = 1e-10) -> Column:
    """a[k] / (b[k] + eps) on the keys both maps share."""
    zipped = F.map_zip_with(col(a), col(b), lambda k, x, y: x / (y + F.lit(eps)))
    return F.map_filter(zipped, lambda k, v: v.isNotNull())


def is_android(platform: str | Column) -> Column:
    return F.coalesce(col(platform) == "ANDROID", F.lit(False))


def is_ios(platform: str | Column) -> Column:
    """Anything that is not exactly 'ANDROID' (null excluded)."""
    p = col(platform)
    return F.coalesce(p.isNotNull() & (p != "ANDROID"), F.lit(False))


def is_hindi(tenant: str | Column) -> Column:
    return F.coalesce(col(tenant).isin(*HINDI_TENANTS), F.lit(False))


def is_english(tenant: str | Column) -> Column:
    t = col(tenant)
    return F.coalesce(t.isNotNull() & ~t.isin(*HINDI_TENANTS), F.lit(False))


def app_excluding_siblings(app: str | Column) -> Column:
    """The exclusion mode: a known app that is not one of the sibling apps."""
    a = col(app)
    return F.coalesce(a.isNotNull() & ~a.isin(*SIBLING_APPS), F.lit(False))


def app_allowed(app: str | Column, allowed: Iterable[str] = MAIN_APP_NAMES) -> Column:
    """The allow-list mode: upper-cased app name (null as '') in ``allowed``."""
    return F.upper(F.coalesce(col(app), F.lit(""))).isin(*allowed)


def not_placeholder_user(user: str | Column, placeholders: Iterable[str] = PLACEHOLDER_USERS) -> Column:
    u = col(user)
    return u.isNotNull() & ~u.isin(*placeholders)


def month_bounds(month: str) -> tuple[str, str]:
    """First and last day ('yyyy-MM-dd') of a 'yyyy-MM' month."""
    import calendar

    y, m = (int(p) for p in month.split("-"))
    last = calendar.monthrange(y, m)[1]
    return f"{y:04d}-{m:02d}-01", f"{y:04d}-{m:02d}-{last:02d}"


def shift_day(day: str, days: int) -> str:
    import datetime as dt

    return (dt.date.fromisoformat(day) + dt.timedelta(days=days)).isoformat()


def next_month(month: str) -> str:
    y, m = (int(p) for p in month.split("-"))
    y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return f"{y:04d}-{m:02d}"


def row_digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """16 bytes that are equal for rows equal in all ``columns``, nulls included: a short stand-in when repeated rows are dropped."""
    # 0.0 and -0.0 are equal, but written differently.
    values = [F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)).alias(c) if df.schema[c].dataType == DoubleType() else F.col(c) for c in columns]
    return F.unhex(F.md5(F.to_json(F.struct(*values), {"ignoreNullFields": "false"})))
