"""Where a warehouse keeps its tables, logs, checkpoints and schemas.

Raw (bronze) tables, their checkpoints and the remembered feed schemas live
directly under the root.  Everything derived from them (silver, gold,
change logs, seeds and their checkpoints) lives under a *generation*
folder.  A full refresh starts a new generation, so it rebuilds from every
raw row without deleting anything: older generations stay readable until
an operator removes them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tributary.streaming import fs


@dataclass(frozen=True)
class Layout:
    root: str

    def _p(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    # -- raw layer, shared by every generation ---------------------------
    def bronze(self, feed: str) -> str:
        return self._p("bronze", feed)

    def bronze_checkpoint(self, feed: str) -> str:
        return self._p("_checkpoints", "bronze", feed)

    def schema_dir(self, feed: str) -> str:
        return self._p("_schemas", feed)

    # -- derived layers, per generation ---------------------------------
    def generation(self, spark: SparkSession) -> int:
        """The current generation: the highest marker under ``_generations``."""
        names = [n for n in fs.list_names(spark, self._p("_generations")) if n.isdigit()]
        return max((int(n) for n in names), default=0)

    def start_new_generation(self, spark: SparkSession) -> int:
        """Start a generation by adding a marker; nothing of the old one is touched."""
        nxt = self.generation(spark) + 1
        fs.write_text(spark, self._p("_generations", str(nxt)), "")
        return nxt

    def derived(self, spark: SparkSession, generation: int | None = None) -> "Generation":
        """The folders of one generation (the current one by default)."""
        g = self.generation(spark) if generation is None else generation
        return Generation(self._p(f"gen={g}"))


@dataclass(frozen=True)
class Generation:
    root: str

    def _p(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def checkpoint(self, flow: str) -> str:
        return self._p("_checkpoints", flow)

    def log(self, name: str) -> str:
        return self._p("logs", name)

    def notices(self, name: str) -> str:
        return self._p("notices", name)

    def seeds(self, name: str) -> str:
        return self._p("seeds", name)

    def table(self, schema: str, name: str) -> str:
        return self._p(schema, name)

    def findings(self, feed: str) -> str:
        return self.table("silver_data_quality", f"{feed}_findings")
