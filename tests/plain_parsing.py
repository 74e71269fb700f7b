"""Pure-Python reference parsers for the line formats, used to verify the Spark readers."""

RATING_FIELDS = ("user_id", "item_id", "rating", "ts")


def _is_digits(text):
    return text.isascii() and text.isdigit()


def _is_unsigned_integer(text):
    return _is_digits(text) and len(text) <= 18


def rating_or_reason(line):
    """Parse a rating line into (user_id, item_id, rating, ts), or return the rejection reason."""
    fields = [
        field.strip(" ") for part in line.split("::") for field in part.split("\t")
    ]
    if len(fields) != 4:
        return "field_count"
    values = []
    for name, field in zip(RATING_FIELDS, fields):
        int_part, point, fraction = field.partition(".")
        if name in ("rating", "ts") and field in ("", "NA"):
            values.append(None)
        elif (
            name == "rating"
            and _is_unsigned_integer(int_part)
            and (not point or _is_digits(fraction))
        ):
            values.append(float(field))
        elif _is_unsigned_integer(field):
            values.append(int(field))
        else:
            return name
    return tuple(values)


def film(line):
    """Parse a movie line into (item_id, title, genres). An invalid id becomes None."""
    raw_id, title, genres = (line.split("::", 2) + ["", ""])[:3]
    return (
        int(raw_id) if _is_unsigned_integer(raw_id.strip(" ")) else None,
        title,
        genres,
    )


def enriched(rating_lines, movie_lines):
    """Left join valid ratings to movies on item id. Duplicate movie ids yield one row per match."""
    movies_by_id = {}
    for item_id, *details in map(film, movie_lines):
        movies_by_id.setdefault(item_id, []).append(details)
    return [
        (*rating, *details)
        for rating in map(rating_or_reason, rating_lines)
        if isinstance(rating, tuple)
        for details in movies_by_id.get(rating[1], [(None, None)])
    ]


def decode_lines(content):
    """Decode UTF-8 content, replacing invalid bytes, and split it on LF or CRLF."""
    *terminated_lines, remainder = content.decode("utf-8", "replace").split("\n")
    return [line.removesuffix("\r") for line in terminated_lines] + (
        [remainder] if remainder else []
    )
