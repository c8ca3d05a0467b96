"""The replay of the change feed against a plain one, event by event, and small made-up feeds."""

import json
import random

from roadlens.operators import history
from roadlens.plans import batch
from roadlens.sources.tables import read_table

FIELDS = history.FIELDS
SCHEMA = "change_seq long, cluster_time timestamp, body string"


def replay(events, typed):
    """Versions by following one event after the other; ``typed`` gives a document's typed fields."""
    open_, out = {}, []

    def end(key, seq, op):
        if key in open_:
            start, doc = open_.pop(key)
            out.append((key, start, seq, op, *[doc.get(f) for f in FIELDS]))

    for seq, body in sorted(dict(events).items()):
        try:
            event = json.loads(body)
        except ValueError:
            continue
        op, key = event.get("operationType"), (event.get("documentKey") or {}).get("_id")
        if op == "drop":
            for k in list(open_):
                end(k, seq, op)
        elif key is None:
            continue
        elif op in ("insert", "replace") and isinstance(event.get("fullDocument"), dict):
            end(key, seq, op)
            open_[key] = (seq, typed(event["fullDocument"]))
        elif op == "update" and key in open_:
            doc, change = dict(open_[key][1]), event.get("updateDescription") or {}
            fields = change.get("updatedFields") or {}
            doc |= {k: v for k, v in typed(fields).items() if k in fields} | dict.fromkeys(change.get("removedFields") or [])
            end(key, seq, op)
            open_[key] = (seq, doc)
        elif op == "delete":
            end(key, seq, op)
    return sorted([*out, *((k, s, None, None, *[d.get(f) for f in FIELDS]) for k, (s, d) in open_.items())], key=str)


def typed(doc):
    out = dict(doc)
    if "in_lane" in doc:
        out["in_lane"] = {"True": True, "False": False}.get(doc["in_lane"])
    if doc.get("unix_time") is not None:
        out["unix_time"] = float(doc["unix_time"])
    for f in ("lane", "dist"):
        if doc.get(f) is not None:
            out[f] = int(doc[f])
    return out


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_small_feed_in_blocks(spark, monkeypatch):
    """Made up: a few documents with many changes, dropped twice, in blocks of seven events."""
    monkeypatch.setattr(history, "BLOCK", 7)
    draw, events = random.Random(4), []
    for seq in range(400):
        op = draw.choices(["insert", "replace", "update", "delete", "drop", "other"], [3, 2, 8, 1, 0.2, 0.3])[0]
        doc = {f: v for f, v in {"highway": draw.choice("AB"), "plate": "P", "lane": draw.choice([1, "2", None]), "dist": seq, "in_lane": draw.choice(["True", "False"]),
                                 "unix_time": draw.choice(["1.5", 2])}.items() if draw.random() < 0.7}
        event = {"operationType": op, "documentKey": {"_id": draw.choice("xyz")}}
        if op in ("insert", "replace") and draw.random() < 0.9:
            event["fullDocument"] = doc
        if op == "update" and draw.random() < 0.9:
            event["updateDescription"] = {"updatedFields": doc, "removedFields": draw.sample(sorted(set(FIELDS) - set(doc)), k=min(1, 6 - len(doc)))}
        if draw.random() < 0.05 or op == "drop":
            del event["documentKey"]
        events.append((seq, json.dumps(event)[:draw.choice([None] * 20 + [30])]))
    events += events[50:60]
    table = spark.createDataFrame([(seq, None, body) for seq, body in events], SCHEMA)
    assert rows(history.position_document_history(table)) == replay(events, typed)


def test_tables(spark, sf001, odd):
    for base in (sf001, odd):
        events = [(r["change_seq"], r["body"]) for r in read_table(spark, base, "position_changes").collect() if r["body"] is not None]
        found = rows(batch.position_document_history(spark, base))
        assert found == replay(events, typed) and found
