"""The subscriber e-mail test.

An address counts as a subscriber address when its text holds an ``@``, then at
least one character of any kind (a newline included), then a ``.`` somewhere
later. The test is unanchored: ``x@b.`` passes, ``a@.org`` and ``u@localhost``
fail. ``(?s)`` lets ``.`` match a newline in Java's regex engine.
"""

from __future__ import annotations

from pyspark.sql import Column

from listpulse.functions.labels import col_of

SUBSCRIBER_EMAIL_PATTERN = r"(?s)@.+\."


def is_subscriber_email(c: Column | str) -> Column:
    """True when the e-mail passes the subscriber pattern; NULL for a NULL e-mail."""
    return col_of(c).rlike(SUBSCRIBER_EMAIL_PATTERN)
