"""Report and log line formats.  Data is always inserted as an argument, never read
as a format, so '%' and braces in names or payloads print as they are."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordflow.functions.numbers import java_double_text


def _text(c: Column) -> Column:
    """A value as text, with null printed as 'null'."""
    return F.coalesce(c.cast("string"), F.lit("null"))


def bill_key(name: Column, room: Column) -> Column:
    """Customer name, one space, room: the key text of the billing report."""
    return F.concat(name, F.lit(" "), room)


def tuple_line(key: Column, value: Column) -> Column:
    """'(key,value)' as a pair prints, without quoting."""
    return F.concat(F.lit("("), key, F.lit(","), value.cast("string"), F.lit(")"))


def sales_report_line(products: Column, total_qty: Column, total_amount: Column) -> Column:
    """'id, name, number, ' once per product entry, then 'qty, total'.

    ``products`` is an array of structs with product_id, product_name and
    product_number; an empty or null array prints only 'qty, total'.
    """
    prefix = F.array_join(
        F.transform(F.coalesce(products, F.array()), lambda p: F.concat(
            p["product_id"].cast("string"), F.lit(", "), p["product_name"], F.lit(", "),
            p["product_number"], F.lit(", "))), "")
    return F.concat(prefix, total_qty.cast("string"), F.lit(", "),
                    java_double_text(total_amount))


def message_line(template: str, *cols: Column) -> Column:
    """``template`` with each ``{}`` replaced by the next column's text ('null' for null).

    The columns are inserted as data; '%' and braces inside them print as they are.
    """
    parts = template.split("{}")
    if len(parts) != len(cols) + 1:
        raise ValueError(f"{template!r} has {len(parts) - 1} placeholders for {len(cols)} values")
    pieces = [F.lit(parts[0])]
    for c, text in zip(cols, parts[1:]):
        pieces += [_text(c), F.lit(text)]
    return F.concat(*pieces)


# The log line formats of the message jobs.
CONSUMER_LINE = "offset = {}, key = {}, value = {}"
PERSON_LINE = "first: {} last: {} age: {}"
PERSON_TABLE_LINE = "first= {}, last= {}, age={}"
SENDER_LINE = "sending payload='{}' to topic='{}'"
RECEIVER_LINE = "received payload='{}'"


def consumer_line(offset: Column, key: Column, value: Column) -> Column:
    """'offset = N, key = K, value = V' with null printed as 'null'."""
    return message_line(CONSUMER_LINE, offset, key, value)


def person_line(first: Column, last: Column, age: Column) -> Column:
    """'first: F last: L age: A'."""
    return message_line(PERSON_LINE, first, last, age)


def person_table_line(first: Column, last: Column, age: Column) -> Column:
    """'first= F, last= L, age=A', the ingest log line."""
    return message_line(PERSON_TABLE_LINE, first, last, age)


def sender_line(payload: Column, topic: Column) -> Column:
    """"sending payload='P' to topic='T'"."""
    return message_line(SENDER_LINE, payload, topic)


def receiver_line(payload: Column) -> Column:
    """"received payload='P'", a null payload printing 'null'."""
    return message_line(RECEIVER_LINE, payload)
