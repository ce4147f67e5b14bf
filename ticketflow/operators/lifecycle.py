"""What became of tickets: their SLA, backlog and resolving team, from the helpdesk's status changes.

``tickets`` holds one row per ticket id. Changes are matched by exactly equal
id; those of unknown tickets and repeated rows make no difference. The later of
two changes is that with the greater time, then the greater ``change_id``. Every
report shuffles by ticket id once and then counts few rows per team.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.functions.event_time import add_hours, utc_date

RESOLVED = "RESOLVED"


def _with_changes(tickets: DataFrame, changes: DataFrame) -> DataFrame:
    """Each ticket once per change, and once with a null ``change`` if it has none."""
    change = changes.select(
        F.col("ticket_id").alias("_changed"),
        F.struct("changed_at", "change_id", "status").alias("change"),
    )
    return tickets.join(change, F.col("ticket_id") == F.col("_changed"), "left").drop("_changed")


def _is_open(last_change: Column) -> Column:
    return F.coalesce(last_change["status"] != RESOLVED, F.lit(True))


def sla_breaches(tickets: DataFrame, changes: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Per team: tickets due before ``as_of``, those open when they fell due, and those open at ``as_of``.

    ``tickets`` needs ``ticket_id``, ``support_team``, ``created_ts`` and ``sla_hours``; tickets
    without a creation time are left out. ``as_of`` is the time of the last change unless given;
    without any change there are no rows then.
    """
    if as_of is None:
        micros = changes.agg(F.unix_micros(F.max("changed_at"))).first()[0]
        now = F.timestamp_micros(F.lit(micros).cast("long"))
    else:
        now = F.lit(as_of)
    due = tickets.select("ticket_id", "support_team", add_hours(F.col("created_ts"), F.col("sla_hours")).alias("due_at"))
    rows = _with_changes(due.where(F.col("due_at") < now), changes)

    def last_until(instant: Column) -> Column:
        return F.max(F.when(F.col("change.changed_at") <= instant, F.col("change")))

    states = rows.groupBy("ticket_id", "support_team", "due_at").agg(
        _is_open(last_until(F.col("due_at"))).alias("at_due"), _is_open(last_until(now)).alias("at_end")
    )
    return states.groupBy("support_team").agg(
        F.count(F.lit(1)).alias("due_tickets"), F.count_if("at_due").alias("breached"), F.count_if("at_end").alias("open_overdue")
    )


def daily_backlog(tickets: DataFrame, changes: DataFrame) -> DataFrame:
    """Per team and UTC date with any event: tickets opened, tickets resolved, and tickets open at the day's end.

    ``tickets`` needs ``ticket_id``, ``support_team`` and ``created_ts``; tickets without a creation
    time are left out. A ticket counts for its own team wherever it is transferred to. Each
    ticket adds to the open count on the days that change its state; a running sum over the
    team's days gives the backlog.
    """
    known = tickets.where(F.col("created_ts").isNotNull()).select("ticket_id", "support_team", "created_ts")
    nothing = F.lit(None).cast("struct<changed_at:timestamp,change_id:bigint,status:string>")
    events = _with_changes(known, changes).select("ticket_id", "support_team", F.inline(F.array(
        F.struct(utc_date(F.col("created_ts")).alias("date"), F.lit(True).alias("created"), nothing.alias("change")),
        F.struct(utc_date(F.col("change.changed_at")).alias("date"), F.lit(False).alias("created"), F.col("change").alias("change")),
    ))).where("date is not null")
    days = events.groupBy("ticket_id", "support_team", "date").agg(
        F.max("created").alias("created"),
        F.max("change").alias("last_change"),
        F.coalesce(F.max(F.col("change.status") == RESOLVED), F.lit(False)).alias("resolved"),
    )
    by_day = Window.partitionBy("ticket_id").orderBy("date")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_open = F.max("created").over(so_far) & _is_open(F.last("last_change", ignorenulls=True).over(so_far))
    days = days.withColumn("open", is_open.cast("int"))
    days = days.withColumn("more_open", F.col("open") - F.lag("open", 1, 0).over(by_day))
    teams = days.groupBy("support_team", "date").agg(
        F.count_if("created").alias("opened"), F.count_if("resolved").alias("resolved"), F.sum("more_open").alias("more_open")
    )
    team_days = Window.partitionBy("support_team").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return teams.select("support_team", "date", "opened", "resolved", F.sum("more_open").over(team_days).alias("open_at_end"))


def ticket_history(tickets: DataFrame, changes: DataFrame) -> DataFrame:
    """Each ticket's periods of one status and one team, without gaps or overlaps; the last has no end.

    ``tickets`` needs ``ticket_id``, ``support_team`` and ``created_ts``. The history begins with the
    creation or the first change, whichever is earlier; a ticket with neither has none. The status is
    null before the first change. A change that names no team leaves the ticket with the team it had.
    Changes at one instant are merged before they are ordered.
    """
    own = tickets.select("ticket_id", F.col("support_team").alias("own_team"), "created_ts")
    change = changes.where("changed_at is not null").select(
        F.col("ticket_id").alias("_changed"), "changed_at",
        F.struct("change_id", "status").alias("change"),
        F.when(F.col("support_team").isNotNull(), F.struct("change_id", "support_team")).alias("named"),
    )
    instants = change.groupBy("_changed", "changed_at").agg(F.max("change").alias("change"), F.max("named").alias("named"))
    rows = own.join(instants, F.col("ticket_id") == F.col("_changed"), "left")
    both = [F.struct(F.col(at).alias("at"), F.lit(changed).alias("changed")) for at, changed in (("created_ts", False), ("changed_at", True))]
    events = rows.select("ticket_id", "own_team", "change", "named", F.inline(F.array(*both)))
    events = events.where("at is not null").groupBy("ticket_id", "own_team", "at").agg(
        F.max(F.when(F.col("changed"), F.col("change"))).alias("change"), F.max(F.when(F.col("changed"), F.col("named"))).alias("named")
    )
    in_order = Window.partitionBy("ticket_id").orderBy("at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = events.select(
        "ticket_id", "at",
        F.struct(
            F.last("change", ignorenulls=True).over(so_far)["status"].alias("status"),
            F.coalesce(F.last("named", ignorenulls=True).over(so_far)["support_team"], "own_team").alias("support_team"),
        ).alias("state"),
    )
    starts = states.withColumn("before", F.lag("state").over(in_order)).where(~F.col("state").eqNullSafe(F.col("before")))
    return starts.select(
        "ticket_id", F.col("at").alias("valid_from"), F.lead("at").over(in_order).alias("valid_to"), "state.status", "state.support_team"
    )


def routing_outcomes(tickets: DataFrame, changes: DataFrame) -> DataFrame:
    """Tickets per request type, team they were routed to and team that resolved them last.

    ``tickets`` needs ``ticket_id``, ``request_type`` and ``support_team``. Tickets that were never
    resolved are left out. The resolving team is null where the change names none.
    """
    last = F.max(F.struct("changed_at", "change_id", "support_team"))
    resolved = changes.where(F.col("status") == RESOLVED).groupBy("ticket_id").agg(last.alias("last"))
    routed = tickets.select("ticket_id", "request_type", F.col("support_team").alias("routed_team"))
    outcomes = routed.join(resolved, "ticket_id").withColumn("resolving_team", F.col("last.support_team"))
    return outcomes.groupBy("request_type", "routed_team", "resolving_team").agg(F.count(F.lit(1)).alias("tickets"))
