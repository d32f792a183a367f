"""Entity registry: the eight dump entities, their raw attributes and typed columns.

Every entity carries a ``sites`` column; ids are unique only within a site, so
``sites`` is part of every key and every entity join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Code lists of the dump format.
QUESTION = 1
ANSWER = 2
VOTE_ACCEPT = 1
VOTE_UP = 2
VOTE_DOWN = 3
LINK_LINKED = 1
LINK_DUPLICATE = 3

# The sites shown as columns of the dashboard trend tables, in column order.
TREND_SITES = (
    "alder", "brine", "cobble", "dune", "ember", "fjord", "grove",
    "heron", "islet", "juniper", "kelp", "lichen", "marsh",
)

_BIG = T.LongType()
_INT = T.IntegerType()
_STR = T.StringType()
_TS = T.TimestampNTZType()
_BOOL = T.BooleanType()


@dataclass(frozen=True)
class Entity:
    """One dump entity: its file name stem, typed columns and primary key (typed names)."""

    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: tuple[str, ...] = ("sites", "id")

    @property
    def attributes(self) -> list[str]:
        """Dump attribute spellings, in column order."""
        return [a for a, _ in self.columns]

    @property
    def typed_names(self) -> list[str]:
        return [a.lower() for a, _ in self.columns]

    def raw_schema(self) -> T.StructType:
        """All-string schema of the raw table: attributes, then ``sites``."""
        return T.StructType(
            [T.StructField(a, _STR) for a in self.attributes] + [T.StructField("sites", _STR)]
        )

    def typed_schema(self) -> T.StructType:
        """Typed schema: lower-case names, cast types, then ``sites``."""
        return T.StructType(
            [T.StructField(a.lower(), t) for a, t in self.columns] + [T.StructField("sites", _STR)]
        )


ENTITIES: dict[str, Entity] = {
    e.name: e
    for e in (
        Entity("Posts", (
            ("Id", _BIG), ("PostTypeId", _INT), ("ParentId", _BIG), ("AcceptedAnswerId", _BIG),
            ("CreationDate", _TS), ("Score", _INT), ("ViewCount", _INT), ("Body", _STR),
            ("OwnerUserId", _BIG), ("LastEditorUserId", _BIG), ("LastEditorDisplayName", _STR),
            ("LastEditDate", _TS), ("LastActivityDate", _TS), ("Title", _STR), ("Tags", _STR),
            ("AnswerCount", _INT), ("CommentCount", _INT), ("FavoriteCount", _INT),
            ("ClosedDate", _TS),
        )),
        Entity("Users", (
            ("Id", _BIG), ("Reputation", _INT), ("CreationDate", _TS), ("DisplayName", _STR),
            ("LastAccessDate", _TS), ("WebsiteUrl", _STR), ("Location", _STR), ("AboutMe", _STR),
            ("Views", _INT), ("UpVotes", _INT), ("DownVotes", _INT), ("AccountId", _BIG),
        )),
        Entity("Comments", (
            ("Id", _BIG), ("PostId", _BIG), ("Score", _INT), ("Text", _STR),
            ("CreationDate", _TS), ("UserId", _BIG),
        ), key=("sites", "id", "postid")),
        Entity("Votes", (
            ("Id", _BIG), ("PostId", _BIG), ("VoteTypeId", _INT), ("CreationDate", _TS),
        ), key=("sites", "id", "postid")),
        Entity("Badges", (
            ("Id", _BIG), ("UserId", _BIG), ("Name", _STR), ("Date", _TS), ("Class", _INT),
            ("TagBased", _BOOL),
        ), key=("sites", "id", "userid")),
        Entity("Tags", (
            ("Id", _BIG), ("TagName", _STR), ("Count", _INT), ("ExcerptPostId", _BIG),
            ("WikiPostId", _BIG),
        ), key=("sites", "id", "tagname")),
        Entity("PostLinks", (
            ("Id", _BIG), ("CreationDate", _TS), ("PostId", _BIG), ("RelatedPostId", _BIG),
            ("LinkTypeId", _INT),
        ), key=("sites", "id", "postid")),
        Entity("PostHistory", (
            ("Id", _BIG), ("PostHistoryTypeId", _INT), ("PostId", _BIG), ("RevisionGUID", _STR),
            ("CreationDate", _TS), ("UserId", _BIG), ("Text", _STR), ("CloseReasonId", _INT),
        )),
    )
}


def entity(name: str) -> Entity:
    """Look an entity up by name, ignoring case; unknown names raise ``ValueError``."""
    for e in ENTITIES.values():
        if e.name.lower() == name.strip().lower():
            return e
    raise ValueError(f"unknown entity {name!r}; expected one of {', '.join(ENTITIES)}")


def table_name(name: str) -> str:
    """Stored (lower-case) table name of an entity."""
    return entity(name).name.lower()
