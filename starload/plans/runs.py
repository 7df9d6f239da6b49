"""Loading delivery runs onto a warehouse.

Each delivery run is one batch: its accepted lines are numbered, deduplicated
into candidates, checked by the quality gate, upserted into the dimensions and
turned into facts.  A run is refused as a whole, writing nothing, when a
blocking rule fires or when an order number would get a second version of its
measures.  Runs are applied in order because each run's upserts and key
assignment depend on the state the previous run left; everything inside a run
is a set-based Spark plan.

Policies for a refused run:

* ``carry``: its files wait and join the next run (the inbox is not emptied);
* ``quarantine``: its files are set aside and never loaded.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starload.operators import dimensions, facts
from starload.operators.dedup import written_candidates
from starload.operators.staging import accepted_lines, candidate_lines, number_records, rejected_files, stage
from starload.plans import validation
from starload.plans.warehouse import Warehouse, with_lineage, write_warehouse
from starload.runtime import materialize, new_scratch_path, side_by_side, written


@dataclass(frozen=True)
class Inbox:
    """The delivered files of an inbox, prepared once for every run.

    After ``staged_by_run`` it also holds each run's staged lines, candidates and rule table.
    """

    manifest: DataFrame  # file_id, file_name, batch_no, encoding, layout, n_header
    accepted: DataFrame  # accepted lines, not yet numbered
    rejects: DataFrame  # rejected files
    staged: DataFrame | None = None  # numbered within each run
    candidates: dict[str, DataFrame] | None = None
    rules: dict[int, list[Row]] | None = None

    def in_batches(self, batches: list[int]) -> DataFrame:
        """The manifest of some delivery runs."""
        return self.manifest.filter(F.col("batch_no").isin(batches))

    def runs(self) -> list[int]:
        return sorted(r.batch_no for r in self.manifest.select("batch_no").distinct().collect())


def manifest_of(feed_files: DataFrame) -> DataFrame:
    """The run manifest columns (see ``starload.sources.landed.manifest``)."""
    from starload.sources.landed import manifest

    return manifest(feed_files)


def prepare_inbox(raw: DataFrame, manifest: DataFrame) -> Inbox:
    """Find the rejected files, written once, and with them the accepted lines."""
    rejects = materialize(rejected_files(candidate_lines(raw)), "rejects")
    return Inbox(manifest, accepted_lines(raw, rejects), rejects)


def staged_by_run(inbox: Inbox) -> Inbox:
    """Stage, deduplicate and check every run of the inbox in one pass.

    None of this depends on what the warehouse holds, so only the steps that do are
    left to be taken run by run.  Runs that are loaded together are staged anew.
    """
    staged = materialize(stage(inbox.accepted, by_run=True, persist=False), "staged", by="batch_no")
    candidates = written_candidates(staged, ["batch_no"], by="batch_no")
    violations = validation.rule_violations(staged, candidates, inbox.manifest)
    rules: dict[int, list[Row]] = {}
    for row in validation.rule_table(inbox.manifest, violations).collect():
        rules.setdefault(row.batch_no, []).append(row)
    return replace(inbox, staged=staged, candidates=candidates, rules=rules)


@dataclass
class RunOutcome:
    run: int
    batches: list[int]
    loaded: bool
    rules: list[Row]
    conflicts: int
    state: Warehouse
    appended: DataFrame | None = None
    staged: DataFrame | None = None
    notes: list[str] = field(default_factory=list)

    def blocking_rules(self) -> list[str]:
        out = [r.rule for r in self.rules if r.blocking and r.violations > 0]
        if self.conflicts:
            out.append("conflict")
        return out


def stage_run(inbox: Inbox, batches: list[int], run: int, load_ts: _dt.datetime | None = None,
              folder: str | None = None) -> DataFrame:
    """Number the accepted lines of ``batches`` as one run, written once (to ``folder``)."""
    known = inbox.staged is not None
    lines = (inbox.staged if known else inbox.accepted).filter(F.col("batch_no").isin(batches)).withColumn(
        "batch_no", F.lit(run))
    if not known:
        return written(stage(lines, load_ts=load_ts, persist=False), folder, "staged")
    lines = lines.withColumn("LoadDate", F.lit(load_ts or _dt.datetime.now(_dt.timezone.utc)).cast("timestamp"))
    if len(batches) == 1 and folder is None:
        return lines
    return written(number_records(lines), folder, "staged")


def run_rules(staged: DataFrame, candidates, inbox: Inbox, batches: list[int], run: int) -> list[Row]:
    """The run's rule table."""
    man = inbox.in_batches(batches).withColumn("batch_no", F.lit(run))
    runs = staged.sparkSession.createDataFrame([(run,)], "batch_no int")
    return validation.rule_table(runs, validation.rule_violations(staged, candidates, man)).collect()


def load_run(state: Warehouse, inbox: Inbox, batches: list[int], run: int,
             load_ts: _dt.datetime | None = None, folder: str | None = None,
             staged: DataFrame | None = None, cands: dict[str, DataFrame] | None = None) -> RunOutcome:
    """Load the accepted lines of ``batches`` as run ``run`` onto ``state``.

    Validates everything first; only an accepted run writes, and it writes
    all four tables to a new folder.  A run without lines leaves the state as it is.  ``staged`` passes in the run's staged
    batch when it was already numbered (loading the same run again), ``cands`` its candidates.
    """
    rules = None
    if staged is None:
        staged = stage_run(inbox, batches, run, load_ts)
        if inbox.rules is not None and batches == [run]:
            cands = {name: c.filter(F.col("batch_no") == run) for name, c in inbox.candidates.items()}
            rules = inbox.rules[run]
    cands = cands or written_candidates(staged, ["batch_no"])
    found = side_by_side(staged.sparkSession, {
        "rules": lambda: rules or run_rules(staged, cands, inbox, batches, run),
        "conflicts": lambda: facts.conflicting_orders(state.fact_orders(), cands["facts"]).count(),
        "empty": staged.isEmpty,
    })
    outcome = RunOutcome(run, batches, False, found["rules"], found["conflicts"], state, staged=staged)
    if outcome.blocking_rules() or found["empty"]:
        return outcome

    spark = staged.sparkSession
    folder = folder or new_scratch_path(spark, f"run-{run}")
    dims = write_warehouse(
        Warehouse(
            dimensions.upsert_clients(state.clients, cands["clients"]),
            dimensions.upsert_products(state.products, cands["products"]),
            dimensions.insert_ignore_payments(state.payments, cands["payments"]),
            None,
        ),
        folder,
    )
    built = facts.build_fact_orders(staged, dims.clients, dims.products, dims.payments)
    appended = with_lineage(facts.facts_to_append(state.fact_orders(), built), run)
    path = f"{folder}/appended_facts"
    appended.write.mode("errorifexists").parquet(path)
    appended = spark.read.parquet(path)
    new_facts = state.facts.unionByName(appended)
    outcome.loaded = True
    outcome.appended = appended
    outcome.state = Warehouse(dims.clients, dims.products, dims.payments, new_facts)
    return outcome


def incremental_load(state: Warehouse, inbox: Inbox, policy: str = "carry",
                     load_ts: _dt.datetime | None = None) -> list[RunOutcome]:
    """Apply every run in order; see the module docstring for ``policy``."""
    outcomes = []
    waiting: list[int] = []
    for run in inbox.runs():
        batches = waiting + [run] if policy == "carry" else [run]
        out = load_run(state, inbox, batches, run, load_ts)
        outcomes.append(out)
        if out.loaded:
            state = out.state
            waiting = []
        elif policy == "carry":
            waiting = batches
    return outcomes


def final_facts(outcomes: list[RunOutcome], initial: Warehouse) -> DataFrame:
    """The fact table after the last run, with its ``loaded_run`` lineage."""
    state = initial
    for o in outcomes:
        if o.loaded:
            state = o.state
    return state.facts


def archive_runs(manifest: DataFrame, outcomes: list[RunOutcome]) -> DataFrame:
    """When each file leaves the inbox: after the first accepted run at or after its own."""
    accepted = [o.run for o in outcomes if o.loaded]
    spark = manifest.sparkSession
    acc = spark.createDataFrame([(r,) for r in accepted], "archived_run int")
    j = manifest.select("file_id", "file_name", "batch_no").join(
        F.broadcast(acc), F.col("archived_run") >= F.col("batch_no"), "left"
    )
    return j.groupBy("file_id", "file_name").agg(F.min("archived_run").alias("archived_run"))


def quarantine_table(inbox: Inbox, outcomes: list[RunOutcome]) -> DataFrame:
    """Files of refused runs with the run and the blocking rules that fired."""
    refused = [(b, o.run, ",".join(o.blocking_rules())) for o in outcomes if not o.loaded for b in o.batches]
    spark = inbox.manifest.sparkSession
    ref = spark.createDataFrame(refused, "batch_no int, run int, rules string")
    return inbox.manifest.join(F.broadcast(ref), "batch_no", "inner").select(
        "file_id", "file_name", "run", "rules"
    )


def write_load_audit(staged: DataFrame, candidates, load_ts: _dt.datetime, folder: str) -> DataFrame:
    """Append the batch's output sizes with the load instant to an audit table."""
    spark = staged.sparkSession
    counts = [("staged", staged)] + [(k, v) for k, v in candidates.items()]
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).withColumn("output", F.lit(k)) for k, df in counts]
    audit = parts[0]
    for p in parts[1:]:
        audit = audit.unionByName(p)
    audit = audit.withColumn("LoadDate", F.lit(load_ts).cast("timestamp"))
    audit.write.mode("append").parquet(folder)
    return spark.read.parquet(folder)
