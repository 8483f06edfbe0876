"""Decoders from raw lines and messages to typed records.

Each decoder returns columns, so callers stay in one projection and the whole
decode runs in whole-stage generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import jsonfields as J
from tidewater.functions.text import jvm_trim, split_keep_inner, to_decimal_int
from tidewater.functions.timefmt import parse_utc

# ---------------------------------------------------------------- brand lines


def brand_line(line: Column) -> dict[str, Column]:
    """Fields of a ``brand_id,brand_name,telephone,brand_status[,amount]`` line.

    The line is stripped of edge controls and split on commas with trailing
    empty fields dropped; there is no quoting, so a comma inside a name
    shifts the later fields.  ``valid`` needs four fields and an integer id.
    """
    fields = split_keep_inner(jvm_trim(line), ",")
    brand_id = to_decimal_int(F.get(fields, 0))
    return {
        "brand_id": brand_id,
        "brand_name": F.get(fields, 1),
        "telephone": F.get(fields, 2),
        "brand_status": F.get(fields, 3),
        "amount": F.get(fields, 4).try_cast("double"),
        "n_fields": F.size(fields),
        "valid": (F.size(fields) >= 4) & brand_id.isNotNull(),
    }


def parse_brand_lines(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Project raw feed lines to parsed brand fields plus a ``valid`` flag."""
    keep = keep if keep is not None else [c for c in lines.columns if c != line_col]
    parsed = brand_line(F.col(line_col))
    return lines.select(*keep, *[c.alias(n) for n, c in parsed.items() if n != "n_fields"])


# ---------------------------------------------------------------- behaviour topic

# One field of a '|'-separated, '"'-quoted value: a quoted run (with "" as an
# escaped quote) or an unquoted run without separator or quote.
_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^|"]*)'
_THREE_FIELDS = rf"^{_FIELD}\|{_FIELD}\|{_FIELD}\z"
_DIGITS = r"^[+-]?[0-9]+\z"


def _unquote(field: Column) -> Column:
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def behavior_value(value: Column) -> dict[str, Column]:
    """Decode ``user_id|item_id|behavior``; ``ok`` is false for anything else."""
    matched = value.rlike(_THREE_FIELDS)
    f1 = _unquote(F.regexp_extract(value, _THREE_FIELDS, 1))
    f2 = _unquote(F.regexp_extract(value, _THREE_FIELDS, 2))
    f3 = _unquote(F.regexp_extract(value, _THREE_FIELDS, 3))
    user_id = F.when(f1.rlike(_DIGITS), f1.try_cast("bigint"))
    item_id = F.when(f2.rlike(_DIGITS), f2.try_cast("bigint"))
    ok = F.coalesce(matched & user_id.isNotNull() & item_id.isNotNull(), F.lit(False))
    return {
        "user_id": F.when(ok, user_id),
        "item_id": F.when(ok, item_id),
        "behavior": F.when(ok, f3),
        "ok": ok,
    }


# ---------------------------------------------------------------- client session log


def session_payload(v: Column) -> dict[str, Column]:
    """Fields of one parsed client log object; all are null when it is corrupt."""
    return {
        "guid": J.json_bigint(v, "$.guid"),
        "session_id": J.json_string(v, "$.sessionId"),
        "event_id": J.json_string(v, "$.eventId"),
        "event_time": J.json_bigint(v, "$.eventTime"),
        "channel": J.json_string(v, "$.channel"),
        "corrupt": v.isNull(),
    }


def check_session_log(log: DataFrame) -> DataFrame:
    """recv_seq, recv_ts, payload and ``reason``: the first failed check of each client log line, or null."""
    return J.decode_columns(log, "payload", ["recv_seq", "recv_ts", "payload"], lambda v: {"reason": (
        F.when(v.isNull(), F.lit("malformed"))
        .when(~J.json_present(v, "$.guid"), F.lit("missing_guid"))
        .when(~J.json_present(v, "$.eventId"), F.lit("missing_event"))
        .when(~J.is_json_number(v, "$.eventTime"), F.lit("bad_time")))})


def decode_session_log(log: DataFrame) -> DataFrame:
    """recv_seq, recv_ts, the decoded fields of every client log row, and ``countable``.

    ``countable`` marks rows the session count accepts: a parsed object with
    an integer guid and string session and event ids.
    """

    def fields(v: Column) -> dict[str, Column]:
        out = session_payload(v)
        out["countable"] = (~out["corrupt"] & out["guid"].isNotNull() & out["session_id"].isNotNull()
                            & out["event_id"].isNotNull())
        return out

    return J.decode_columns(log, "payload", ["recv_seq", "recv_ts"], fields)


def countable_sessions(log: DataFrame) -> DataFrame:
    """Rows the session count accepts: a parsed object, integer guid, string ids."""
    return decode_session_log(log).where(F.col("countable")).drop("countable")


# ---------------------------------------------------------------- user profiles

REG_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss.SSS"


def _friend(v: Column) -> Column:
    info = F.try_variant_get(v, "$.info", "variant")
    text = lambda of, *names: {n: J.json_string(of, f"$.{n}") for n in names}
    return J.json_object(v, {**text(v, "name"), "info": J.json_object(info, text(info, "addr", "gender"))})


def user_payload(v: Column) -> dict[str, Column]:
    """Fields of one parsed user profile with a fixed nested schema; all are null when it is corrupt."""
    reg_text = J.json_string(v, "$.regTime")
    return {
        "id": J.json_bigint(v, "$.id"),
        "name": J.json_string(v, "$.name"),
        "nick": J.json_string(v, "$.nick"),
        "age": J.json_int(v, "$.age"),
        "gender": J.json_string(v, "$.gender"),
        "reg_time": F.when(reg_text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}\z"),
                           parse_utc(reg_text, REG_TIME_PATTERN)),
        "friends": J.json_array(v, "$.friends", _friend),
        "corrupt": v.isNull(),
    }


def decode_user_topic(topic: DataFrame) -> DataFrame:
    """Position, broker metadata and the decoded profile of every user record (payload parsed once)."""
    return J.decode_columns(topic, "payload", ["topic_partition", "topic_offset", "msg_ts", "msg_key"], user_payload)
