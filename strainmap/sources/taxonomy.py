"""The label taxonomy: family and category ids and names.

The taxonomy is a small dimension table (one row per label).  It is read once
and turned into literal lookup maps, so that label encoding runs as plain column
expressions on every row.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Label count of the model output; id 29 means "no category" during training.
NUM_LABELS = 29
NO_CATEGORY = 29


@dataclass(frozen=True)
class Taxonomy:
    names: dict[int, str] = field(default_factory=dict)
    family_ids: dict[str, int] = field(default_factory=dict)
    category_of: dict[int, int | None] = field(default_factory=dict)

    @classmethod
    def from_frame(cls, taxonomy: DataFrame) -> Taxonomy:
        rows = taxonomy.select("label_id", "label_name", "kind", "category_id").collect()
        names = {int(r.label_id): r.label_name for r in rows}
        families = {r.label_name: int(r.label_id) for r in rows if r.kind == "family"}
        category_of = {int(r.label_id): (None if r.category_id is None else int(r.category_id))
                       for r in rows if r.kind == "family"}
        return cls(names=names, family_ids=families, category_of=category_of)

    # -- column expressions -------------------------------------------------

    def family_id_map(self) -> Column:
        """Literal map from family name to label id (exact, case-sensitive)."""
        if not self.family_ids:
            return F.create_map().cast("map<string,int>")
        items = []
        for name, lid in sorted(self.family_ids.items(), key=lambda kv: kv[1]):
            items += [F.lit(name), F.lit(lid)]
        return F.create_map(*items)

    def category_map(self) -> Column:
        """Literal map from family id to its category id; families without one are absent."""
        items = []
        for lid, cat in sorted(self.category_of.items()):
            if cat is not None:
                items += [F.lit(lid), F.lit(cat)]
        if not items:
            return F.create_map().cast("map<int,int>")
        return F.create_map(*items)

    def name_map(self) -> Column:
        """Literal map from any label id to its name."""
        items = []
        for lid, name in sorted(self.names.items()):
            items += [F.lit(lid), F.lit(name)]
        if not items:
            return F.create_map().cast("map<int,string>")
        return F.create_map(*items)

    def family_names(self) -> list[str]:
        return [n for n, _ in sorted(self.family_ids.items(), key=lambda kv: kv[1])]


def label_names(ids: Column, taxonomy: Taxonomy) -> Column:
    """Label ids to names, in order; an unknown id gives null."""
    names = taxonomy.name_map()
    return F.transform(ids, lambda i: F.try_element_at(names, i))


def all_known_families(labels: Column, taxonomy: Taxonomy) -> Column:
    """True when every label is exactly a family name (and the list is non-empty)."""
    fam = taxonomy.family_id_map()
    return (labels.isNotNull() & (F.size(labels) > 0)
            & F.forall(labels, lambda l: F.map_contains_key(fam, l)))


def encode_labels(labels: Column, taxonomy: Taxonomy, sentinel: int | None = NO_CATEGORY) -> Column:
    """Family names to ids; a single family gains its category.

    With ``sentinel`` set (training), a single family without a category gains
    the sentinel id; with ``sentinel=None`` (indexing) it gains nothing.
    """
    fam = taxonomy.family_id_map()
    cats = taxonomy.category_map()
    ids = F.transform(labels, lambda l: F.try_element_at(fam, l))
    first = F.try_element_at(ids, F.lit(1))
    cat = F.try_element_at(cats, first) if taxonomy.category_of else F.lit(None).cast("int")
    if sentinel is None:
        single = F.when(cat.isNotNull(), F.concat(ids, F.array(cat))).otherwise(ids)
    else:
        single = F.concat(ids, F.array(F.coalesce(cat, F.lit(sentinel))))
    return F.when(F.size(ids) == 1, single).otherwise(ids)
