"""The incremental flows of the warehouse.

Each flow streams one raw (bronze) table with its own checkpoint and
``trigger(availableNow=True)``.  Inside ``foreachBatch`` it reuses the batch
operators: findings are written to the batch's own partition of the feed's
findings table, accepted events are merged into a current-state table or
written to a bucketed change log, and a keyed target changes in one step.

Flows of one target run one after another, so each target has one writer.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.clock import load_clock
from tributary.plans import customers, facts, inventory, orders, products
from tributary.plans.current import INVENTORY, ORDERS, CurrentTable
from tributary.plans.warehouse import CHANNELS
from tributary.sources.feeds import CUSTOMER_FEEDS, FEEDS, PRODUCT_FEEDS
from tributary.sources.ingest import BATCH, _finish, read_increment, read_raw_table, stream_name
from tributary.streaming import fs
from tributary.streaming.buckets import BUCKET, append_log, log_buckets, read_buckets, touched_buckets, write_notice
from tributary.streaming.keyed import KeyedTable
from tributary.streaming.layout import Generation, Layout

DEFAULT_BUCKETS = 16
#: Events of a batch whose keys are sent to every task.
FEW_EVENTS = 500_000


@dataclass
class Flows:
    """Incremental maintenance of every table under ``layout``.

    ``buckets`` is the number of key-hash buckets of a new change log; size
    it so a bucket is a comfortable task (a few hundred MB) at full scale.  A
    log keeps the number that it began with; current-state tables find their own.

    ``enrichment`` decides what the change logs fill other feeds' attributes
    from: ``"load"`` uses every raw row loaded when the batch runs (so a log
    built after loading everything equals the batch log), ``"delivery_day"``
    only rows delivered up to the event's own delivery day, which gives the
    result of one run per delivery day however the days were grouped into
    runs.  ``seed_all`` starts the history of every key at 1900, not only of
    those present when the seed runs.  ``generation`` pins the flows to one generation (default: the
    current one).
    """

    spark: SparkSession
    layout: Layout
    buckets: int = DEFAULT_BUCKETS
    enrichment: str = "load"
    seed_all: bool = False
    generation: int | None = None

    @property
    def gen(self) -> Generation:
        return self.layout.derived(self.spark, self.generation)

    # -- plumbing ---------------------------------------------------------
    def _raw_columns(self, df: DataFrame, feed: str) -> DataFrame:
        """Rows of a raw table with a feed's declared fields in their declared types, so that stored tables keep one type.

        A field that its source has not sent yet is NULL.
        """
        declared = {f.name: f.dataType for f in T.StructType.fromDDL(FEEDS[feed].ddl)} if feed in FEEDS else {}
        sent = [F.col(f"`{c}`").try_cast(declared[c]).alias(c) if c in declared else F.col(f"`{c}`") for c in df.columns if c != BATCH]
        return df.select(*sent, *(F.lit(None).cast(kind).alias(c) for c, kind in declared.items() if c not in df.columns))

    def _stream(self, name: str, feed: str, handle: Callable[[DataFrame, int], None], stop_early: bool = False) -> bool:
        """Run one flow over the new rows of a raw table; False if the table is empty."""
        stream = read_increment(self.spark, self.layout, feed)
        if stream is None:
            return False
        query = (
            stream.writeStream.queryName(stream_name(name))
            .option("checkpointLocation", self.gen.checkpoint(name))
            .foreachBatch(lambda df, bid: handle(self._raw_columns(df, feed), bid))
            .trigger(availableNow=True)
            .start()
        )
        _finish(query, stop_early)
        return True

    def _write_findings(self, findings: DataFrame, feed: str, batch_id: int) -> None:
        findings.write.mode("overwrite").option("compression", "zstd").parquet(f"{self.gen.findings(feed)}/{BATCH}={int(batch_id)}")

    # -- current-state tables -----------------------------------------------
    def current_flow(self, spec: CurrentTable, stop_early: bool = False) -> None:
        """Validate a feed's new rows, keep its findings and upsert its current-state table."""
        feed = spec.feed.name
        target = KeyedTable(self.spark, self.gen.table(spec.schema, spec.table), spec.keys)

        def handle(raw: DataFrame, bid: int) -> None:
            raw = raw.persist()
            self._write_findings(spec.findings(raw), feed, bid)
            target.upsert(spec.events(raw), spec.current, feed, bid)
            raw.unpersist()

        self._stream(f"current_{feed}", feed, handle, stop_early)

    def order_flow(self, feed: str, stop_early: bool = False) -> None:
        """Validate and upsert one channel's orders by ``order_id``."""
        self.current_flow(ORDERS[feed], stop_early)

    def order_event_dedupe_flow(self, feed: str) -> None:
        """Accepted order events, kept once per (order_id, file time) across all runs.

        Streaming ``dropDuplicates`` keeps its keys in the state store, so a
        restart keeps deduplicating; there is no watermark, hence nothing is
        dropped for lateness and the state grows with distinct events.
        """
        stream = read_increment(self.spark, self.layout, feed)
        if stream is None:
            return
        accepted = orders.evaluate(stream).where(F.col("_rejection_reason").isNull())
        events = accepted.select("order_id", "_source_file_modified_at").dropDuplicates(
            ["order_id", "_source_file_modified_at"]
        )
        name = f"{feed}_event_dedupe"
        query = (
            events.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", self.gen.checkpoint(name))
            .option("path", self.gen.table("silver_sales", f"{feed}_events"))
            .option("compression", "zstd")
            .trigger(availableNow=True)
            .start()
        )
        _finish(query, False)

    def current_orders(self) -> DataFrame:
        parts = []
        for ch, feed in CHANNELS.items():
            df = _read(self.spark, self.gen.table("silver_sales", feed))
            if df is not None:
                parts.append(df.select(F.lit(ch).alias("order_source"), *orders.CURRENT_COLUMNS))
        return _union(parts)

    # -- change-log domains (customers, products) ---------------------------
    def change_flow(self, domain: "Domain", feed: str, stop_early: bool = False) -> None:
        """Append one feed's new events to the domain's change log, filled from the
        other feeds' rows delivered up to each event's delivery day."""
        gen, key = self.gen, domain.key
        log_path = gen.log(domain.log_name)
        n = log_buckets(self.spark, log_path, self.buckets)

        def handle(raw: DataFrame, bid: int) -> None:
            raw = raw.persist()
            self._write_findings(domain.findings(raw, feed), feed, bid)
            delivered = domain.feed_events(raw, feed, first_delivered=self.enrichment == "delivery_day").persist()
            touched = touched_buckets(delivered, [key], n)
            raw.unpersist()
            if not touched:
                delivered.unpersist()
                return
            events, logged = delivered, read_buckets(self.spark, log_path, touched)
            if logged is not None:
                earlier = logged.where((F.col("flow") == feed) & (F.col("batch") != int(bid)))
                events = events.join(earlier.select(key, domain.sequence).distinct(), [key, domain.sequence], "left_anti")
            raws = {f: self._lookup(domain, f, delivered) for f in domain.feeds}
            visibility = "delivery_day" if self.enrichment == "delivery_day" else None
            changes = domain.changes(raws, {feed: events}, _few_keys(delivered, key), visibility, self.enrichment == "delivery_day")
            append_log(changes, log_path, [key], n, feed, bid)
            write_notice(self.spark, gen.notices(domain.log_name), feed, bid, touched)
            delivered.unpersist()

        self._stream(f"{domain.log_name}_{feed}", feed, handle, stop_early)

    def _newest(self, domain: "Domain", feed: str) -> KeyedTable:
        return KeyedTable(self.spark, self.gen.table("lookups", feed), (domain.key,))

    def lookup_flow(self, domain: "Domain", feed: str) -> None:
        """Keep the newest row of each key of a feed, for the change flows of the other feeds."""
        newest = self._newest(domain, feed)

        def handle(raw: DataFrame, bid: int) -> None:
            rows = raw.where(F.col(domain.key).isNotNull()).persist()
            newest.upsert(rows, lambda found: domain.newest(found, feed), feed, bid)
            rows.unpersist()

        self._stream(f"lookup_{feed}", feed, handle)

    def _lookup(self, domain: "Domain", feed: str, events: DataFrame) -> DataFrame:
        """What other feeds' events take from ``feed``.

        Enrichment as of the load needs only each key's newest row, from the
        buckets that hold keys of ``events``; enrichment by delivery day needs
        all rows.  A feed with nothing loaded yet is an empty table.
        """
        if self.enrichment == "delivery_day":
            df = read_raw_table(self.spark, self.layout, feed)
        else:
            newest = self._newest(domain, feed)
            now = newest.manifest()
            df = newest.read(touched_buckets(events, [domain.key], now.buckets)) if now else None
        if df is None:
            ddl = FEEDS[feed].ddl + ", _source_file STRING, _source_file_modified_at TIMESTAMP, _ingested_at TIMESTAMP"
            return self.spark.createDataFrame([], ddl)
        return self._raw_columns(df, feed)

    def seed_flow(self, domain: "Domain") -> bool:
        """Note every key present now, once in the target's life; its history then starts at the 1900 sentinel.

        Spark's ``_SUCCESS`` marker of the committed write is what makes it
        run once.  A full refresh starts a new generation and so re-arms it.
        """
        gen = self.gen
        path = gen.seeds(domain.log_name)
        if fs.exists(self.spark, f"{path}/_SUCCESS"):
            return False
        log = read_buckets(self.spark, gen.log(domain.log_name), None)
        if log is None:
            return False
        log.select(domain.key, BUCKET).distinct().write.mode("overwrite").partitionBy(BUCKET).parquet(path)
        n = log_buckets(self.spark, gen.log(domain.log_name), self.buckets)
        write_notice(self.spark, gen.notices(domain.log_name), "seed", 0, list(range(n)))
        return True

    def dim_flow(self, domain: "Domain") -> None:
        """Rebuild the dimension for the buckets the change flows touched."""
        gen = self.gen
        notices = gen.notices(domain.log_name)
        if not fs.has_files(self.spark, notices):
            return
        target = KeyedTable(self.spark, gen.table("gold_shared", domain.dim_name), (domain.key,))

        def handle(batch: DataFrame, bid: int) -> None:
            touched = sorted(r[0] for r in batch.select(BUCKET).distinct().collect())
            log = read_buckets(self.spark, gen.log(domain.log_name), touched)
            if log is None or target.is_applied(domain.log_name, bid):
                return
            seeded = None if self.seed_all else read_buckets(self.spark, gen.seeds(domain.log_name), touched)
            if seeded is None and not self.seed_all:
                seeded = log.select(domain.key).limit(0)
            n = log_buckets(self.spark, gen.log(domain.log_name), self.buckets)
            target.replace(domain.dim(log.drop("flow", "batch", BUCKET), seeded), n, touched, domain.log_name, bid)

        stream = self.spark.readStream.schema("bucket INT, flow STRING, batch LONG").parquet(notices)
        query = (
            stream.writeStream.queryName(stream_name(f"{domain.dim_name}_flow"))
            .option("checkpointLocation", gen.checkpoint(f"{domain.dim_name}_flow"))
            .foreachBatch(handle)
            .trigger(availableNow=True)
            .start()
        )
        _finish(query, False)

    def run_domain(self, domain: "Domain", stop_early: bool = False) -> None:
        if self.enrichment == "load":
            for feed in domain.feeds:
                self.lookup_flow(domain, feed)
        for feed in domain.feeds:
            self.change_flow(domain, feed, stop_early)
        self.seed_flow(domain)
        self.dim_flow(domain)

    # -- inventory --------------------------------------------------------
    def inventory_flow(self, stop_early: bool = False) -> None:
        self.current_flow(INVENTORY, stop_early)

    def current_inventory(self) -> DataFrame | None:
        df = _read(self.spark, self.gen.table("silver_operations", "inventory"))
        return None if df is None else df.select(*inventory.CURRENT_COLUMNS)

    def inventory_snapshot(self) -> None:
        current = self.current_inventory()
        if current is not None:
            inventory.snapshot(current).write.mode("overwrite").parquet(
                self.gen.table("gold_operations", "inventory_snapshot")
            )

    # -- facts ------------------------------------------------------------
    def fact_refresh(self) -> None:
        """Recompute the order fact from current orders and both dimensions and overwrite it."""
        gen = self.gen
        current = self.current_orders()
        dim_c = _read(self.spark, gen.table("gold_shared", CUSTOMER.dim_name))
        dim_p = _read(self.spark, gen.table("gold_shared", PRODUCT.dim_name))
        if current is None or dim_c is None or dim_p is None:
            return
        fact = facts.fact_orders(facts.orders_with_versions(current, dim_c, dim_p), load_clock)
        fact.write.mode("overwrite").option("compression", "zstd").parquet(gen.table("gold_sales", "fact_orders"))

    def table(self, schema: str, name: str) -> DataFrame | None:
        return _read(self.spark, self.gen.table(schema, name))

    def findings(self, feed: str) -> DataFrame | None:
        return _read(self.spark, self.gen.findings(feed))


@dataclass(frozen=True)
class Domain:
    """A change-log domain: several feeds about one entity and its dimension."""

    log_name: str
    dim_name: str
    key: str
    sequence: str
    feeds: tuple[str, ...]
    findings: Callable
    feed_events: Callable
    newest: Callable
    changes: Callable
    dim: Callable


CUSTOMER = Domain(
    log_name="customer_changes",
    dim_name="dim_customer",
    key=customers.KEY,
    sequence=customers.SEQUENCE,
    feeds=CUSTOMER_FEEDS,
    findings=customers.customer_findings,
    feed_events=customers.feed_events,
    newest=customers.newest_raw,
    changes=lambda raws, ev, keys, vis, first: customers.customer_changes(
        raws, visibility=vis, event_filter=ev, lookup_keys=keys, first_delivered=first
    ),
    dim=customers.dim_customer,
)

PRODUCT = Domain(
    log_name="product_changes",
    dim_name="dim_product",
    key=products.KEY,
    sequence=products.SEQUENCE,
    feeds=PRODUCT_FEEDS,
    findings=products.product_findings,
    feed_events=products.feed_events,
    newest=products.newest_raw,
    changes=lambda raws, ev, keys, vis, first: products.product_changes(
        raws, visibility=vis, event_filter=ev, lookup_keys=keys, first_delivered=first
    ),
    dim=products.dim_product,
)


def _few_keys(events: DataFrame, key: str) -> DataFrame | None:
    """The keys of a small batch, to pick its rows of other tables before they are shuffled.

    None for a large batch: picking would shuffle those tables once more than combining them with the events does.
    """
    return F.broadcast(events.select(key).distinct()) if events.count() <= FEW_EVENTS else None


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    keyed = KeyedTable(spark, path, ())
    if keyed.manifest() is not None:
        return keyed.read()
    if not fs.has_files(spark, path):
        return None
    df = spark.read.parquet(path)
    return df.drop(BUCKET) if BUCKET in df.columns else df


def _union(parts: list[DataFrame]) -> DataFrame | None:
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ALL_FEEDS = tuple(FEEDS)
