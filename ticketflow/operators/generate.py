"""Synthetic tickets, reproducible and distributed.

Every field is a function of the row number and a seed, computed with Spark
expressions, so the same (row, seed) gives the same ticket whatever the
partitioning, and a retried task regenerates identical rows. Choices come
from the first 8 hex digits of md5("<seed>:<field>:<row>"). Ticket ids are
``(row * 1597334677 + seed) mod 2^32``: the multiplier is odd, so ids are
distinct for any 2^32 consecutive rows, unlike random 32-bit ids that collide
after some tens of thousands of tickets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.model import CUSTOMER_ID_PREFIX, PRIORITIES, REQUEST_TYPES, TICKET_ID_PREFIX

MAX_ROWS = 1 << 32
_ID_MULTIPLIER = 1597334677

# Three request sentences per request type, in the order of REQUEST_TYPES.
REQUEST_SENTENCES = {
    "TECHNICAL": (
        "Le serveur de base de données ne répond plus depuis ce matin.",
        "Impossible de se connecter au VPN de l'entreprise.",
        "La synchronisation des fichiers échoue avec une erreur de délai.",
    ),
    "BILLING": (
        "La dernière facture comporte un montant incorrect.",
        "Le prélèvement mensuel a été effectué deux fois.",
        "Merci de m'envoyer un devis pour des licences supplémentaires.",
    ),
    "BUG": (
        "Le bouton d'export ne fait rien sur la page des rapports.",
        "L'application plante à l'ouverture d'un fichier volumineux.",
        "Les dates affichées sont décalées d'une heure.",
    ),
    "FEATURE_REQUEST": (
        "Pourriez-vous ajouter un mode sombre à l'interface ?",
        "Nous aimerions exporter les tableaux au format CSV.",
        "Une authentification à deux facteurs serait bien utile.",
    ),
    "GENERAL": (
        "Quels sont vos horaires d'assistance téléphonique ?",
        "Comment ajouter un collègue à notre compte ?",
        "Où trouver la documentation de l'API ?",
    ),
}

_CREATED_AT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"


def _choice(seed: int, field: str, row: Column) -> Column:
    """A uniform non-negative 32-bit number per (seed, field, row)."""
    digest = F.md5(F.concat(F.lit(f"{seed}:{field}:"), row.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def tickets_from_rows(rows: DataFrame, row: str, created: Column, seed: int) -> DataFrame:
    """Six-field tickets for a column of row numbers and a creation-time column."""
    n = F.col(row).cast("long")
    type_index = F.pmod(_choice(seed, "request_type", n), F.lit(len(REQUEST_TYPES)))
    types = F.array(*[F.lit(t) for t in REQUEST_TYPES])
    sentences = F.array(*[F.lit(s) for t in REQUEST_TYPES for s in REQUEST_SENTENCES[t]])
    sentence_index = type_index * 3 + F.pmod(_choice(seed, "request", n), F.lit(3))
    priorities = F.array(*[F.lit(p) for p in PRIORITIES])
    ticket_number = F.pmod(n * F.lit(_ID_MULTIPLIER) + F.lit(seed), F.lit(MAX_ROWS))
    return rows.select(
        F.concat(F.lit(TICKET_ID_PREFIX), F.lpad(F.upper(F.hex(ticket_number)), 8, "0")).alias("ticket_id"),
        F.concat(F.lit(CUSTOMER_ID_PREFIX), (F.lit(1000) + F.pmod(_choice(seed, "customer_id", n), F.lit(9000))).cast("string")).alias("customer_id"),
        F.date_format(F.to_utc_timestamp(created, F.current_timezone()), _CREATED_AT_FORMAT).alias("created_at"),
        F.element_at(sentences, (sentence_index + 1).cast("int")).alias("request"),
        F.element_at(types, (type_index + 1).cast("int")).alias("request_type"),
        F.element_at(priorities, (F.pmod(_choice(seed, "priority", n), F.lit(len(PRIORITIES))) + 1).cast("int")).alias("priority"),
    )


def generate_tickets(spark: SparkSession, count: int, *, seed: int = 0,
                     start: dt.datetime = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc),
                     interval_seconds: float = 1.0, partitions: int | None = None) -> DataFrame:
    """``count`` tickets created ``interval_seconds`` apart from ``start``, as a distributed table."""
    if not 0 <= count <= MAX_ROWS:
        raise ValueError(f"count must be between 0 and {MAX_ROWS}")
    if not 0 <= seed < MAX_ROWS:
        raise ValueError("seed must be a 32-bit non-negative integer")
    rows = spark.range(0, count, numPartitions=partitions)
    step_micros = int(interval_seconds * 1_000_000)
    start_micros = int(start.timestamp() * 1_000_000)
    created = F.timestamp_micros(F.lit(start_micros) + F.col("id") * F.lit(step_micros))
    return tickets_from_rows(rows, "id", created, seed)


def generate_ticket_stream(spark: SparkSession, rows_per_batch: int, *, seed: int = 0) -> DataFrame:
    """An unbounded stream of tickets, ``rows_per_batch`` per micro-batch, created at the source's time."""
    rows = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch).load()
    return tickets_from_rows(rows, "value", F.col("timestamp"), seed)
