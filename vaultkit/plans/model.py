"""Declarative warehouse models and loading them into staging tables.

A model lists entities (each a hub plus a satellite over one source) and links
between them. Loading stages every entity, stores its hub and satellite, then
builds and stores every link from the staged frames, with one load time for
the whole run.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultkit.functions.audit import LOAD_TIME, RECORD_SOURCE
from vaultkit.operators.links import JOIN_TYPES, build_link, chain_links
from vaultkit.operators.staging import hub, satellite, stage
from vaultkit.sources.catalog import Layer, store_table


@dataclass(frozen=True)
class Entity:
    """A business entity: its source, record source, business key and attributes."""

    name: str
    source: str
    record_source: str
    keys: tuple[str, ...]
    attributes: tuple[str, ...]
    hash_key: str = ""
    hub_table: str = ""
    satellite_table: str = ""

    def __post_init__(self):
        if not self.keys:
            raise ValueError(f"entity {self.name} needs a business key")
        object.__setattr__(self, "hash_key", self.hash_key or f"Hub{self.name}HashKey")
        object.__setattr__(self, "hub_table", self.hub_table or f"Hub{self.name}")
        object.__setattr__(self, "satellite_table", self.satellite_table or f"Satellite{self.name}")


@dataclass(frozen=True)
class LinkSpec:
    """A link between two entities, named by side so the order is explicit.

    ``on`` pairs a left column with a right column; ``columns`` are the
    business columns kept after the link key, audit columns and parent keys.
    ``more`` adds further entities to an inner link, each with pairs of a left
    column and its own. With ``how`` as ``semi`` or ``anti`` the link holds the
    left rows that have, or lack, a partner, and its key hashes the left key.
    """

    table: str
    hash_key: str
    left: str
    right: str
    on: tuple[tuple[str, str], ...]
    columns: tuple[str, ...] = ()
    how: str = "inner"
    null_safe: bool = False
    broadcast: bool | None = True
    more: tuple[tuple[str, tuple[tuple[str, str], ...]], ...] = ()

    def __post_init__(self):
        if self.more and (self.how != "inner" or self.null_safe):
            raise ValueError(f"link {self.table}: only plain inner links take more than two entities")

    @property
    def entities(self) -> tuple[str, ...]:
        return self.left, self.right, *(name for name, _ in self.more)


@dataclass(frozen=True)
class Model:
    entities: tuple[Entity, ...]
    links: tuple[LinkSpec, ...] = field(default_factory=tuple)

    def entity(self, name: str) -> Entity:
        for e in self.entities:
            if e.name == name:
                return e
        raise KeyError(name)


def stage_entity(source: DataFrame, entity: Entity, load_ts=None) -> DataFrame:
    """The source with the entity's hash key and audit columns added."""
    return stage(source, entity.hash_key, entity.keys, entity.record_source, load_ts)


def store_entity(staged: DataFrame, entity: Entity, layer: Layer) -> dict[str, DataFrame]:
    """Store the entity's hub and satellite; return both read back by name."""
    return {
        entity.hub_table: store_table(hub(staged, entity.hash_key, entity.keys), layer, entity.hub_table),
        entity.satellite_table: store_table(
            satellite(staged, entity.hash_key, entity.attributes), layer, entity.satellite_table
        ),
    }


def link_frame(spec: LinkSpec, model: Model, staged: Mapping[str, DataFrame]) -> DataFrame:
    """Build a link from the staged frames of its entities according to its spec."""
    entities = [model.entity(name) for name in spec.entities]
    parents = [e.hash_key for e in entities]
    if JOIN_TYPES.get(spec.how.lower()) in ("left_semi", "left_anti"):
        parents = parents[:1]
    columns = [spec.hash_key, LOAD_TIME, RECORD_SOURCE, *parents, *spec.columns]
    if not spec.more:
        return build_link(staged[spec.left], staged[spec.right], list(spec.on), spec.hash_key, parents, columns,
                          how=spec.how, null_safe=spec.null_safe, broadcast=spec.broadcast)
    sides = []
    for k, (entity, pairs) in enumerate(zip(entities[1:], (spec.on, *(on for _, on in spec.more)), strict=True)):
        # Under names of their own, columns that several entities share stay apart.
        renamed = [F.col(c).alias(f"_side{k}_{c}") for _, c in pairs]
        sides.append((staged[entity.name].select(entity.hash_key, *renamed), [(a, f"_side{k}_{c}") for a, c in pairs]))
    return chain_links(staged[spec.left], sides, spec.hash_key, parents, columns, broadcast=spec.broadcast)


def load_model(model: Model, read: Callable[[str], DataFrame], layer: Layer, load_ts=None,
               sources: Mapping[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Load a whole model: entities first, then links. Returns every stored table by name.

    ``read`` maps a source name to a frame; ``sources`` may supply frames directly.
    """
    staged: dict[str, DataFrame] = {}
    stored: dict[str, DataFrame] = {}
    for e in model.entities:
        src = sources[e.source] if sources and e.source in sources else read(e.source)
        staged[e.name] = stage_entity(src, e, load_ts)
        stored.update(store_entity(staged[e.name], e, layer))
    for spec in model.links:
        stored[spec.table] = store_table(link_frame(spec, model, staged), layer, spec.table)
    return stored


def model_from_dict(description: Mapping) -> Model:
    """Build a model from a plain description (as loaded from JSON or YAML).

    ``{"entities": [{"name", "source", "record_source", "keys", "attributes"}],
    "links": [{"table", "hash_key", "left", "right", "on": [[l, r], ...],
    "more": [{"entity", "on"}], ...}]}``
    """
    entities = tuple(
        Entity(
            name=e["name"], source=e["source"], record_source=e["record_source"],
            keys=tuple(e["keys"]), attributes=tuple(e.get("attributes", ())),
            hash_key=e.get("hash_key", ""), hub_table=e.get("hub_table", ""),
            satellite_table=e.get("satellite_table", ""),
        )
        for e in description["entities"]
    )
    links = tuple(
        LinkSpec(
            table=lk["table"], hash_key=lk["hash_key"], left=lk["left"], right=lk["right"],
            on=tuple(tuple(p) for p in lk["on"]), columns=tuple(lk.get("columns", ())),
            how=lk.get("how", "inner"), null_safe=lk.get("null_safe", False), broadcast=lk.get("broadcast", True),
            more=tuple((m["entity"], tuple(tuple(p) for p in m["on"])) for m in lk.get("more", ())),
        )
        for lk in description.get("links", ())
    )
    names = {e.name for e in entities}
    for lk in links:
        for side in lk.entities:
            if side not in names:
                raise ValueError(f"link {lk.table} names unknown entity {side}")
    return Model(entities, links)


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and ``row_count`` read back from storage, in one job."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
