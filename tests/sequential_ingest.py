"""A plain-Python, file-by-file ingest used as the brute-force check of the Spark job.

It applies the landed files one run at a time to in-memory dictionaries,
exactly in the order the rules are stated, with no aggregation tricks.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import unicodedata
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

UTC = dt.timezone.utc
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?$")
DATE = re.compile(r"^\d{4}(-\d{2}(-\d{2})?)?$")


def _space(c: str) -> bool:
    return c in " \t\n\x0b\x0c\r\ufeff" or unicodedata.category(c).startswith("Z")


def trim(s):
    if s is None:
        return None
    i, j = 0, len(s)
    while i < j and _space(s[i]):
        i += 1
    while j > i and _space(s[j - 1]):
        j -= 1
    return s[i:j]


def text(v):
    """A JSON leaf as the text Spark reads into a string column."""
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    if isinstance(v, Decimal):
        return str(float(v))
    return str(v)


def blank(v) -> bool:
    return v is None or (isinstance(v, str) and trim(v) == "")


def integral(v):
    if v is None or isinstance(v, bool):
        return None
    try:
        d = Decimal(str(v).strip())
    except InvalidOperation:
        return None
    if not d.is_finite() or d != d.to_integral_value():
        return None
    return int(d)


def fraction(v):
    if v is None or isinstance(v, bool):
        return None
    try:
        d = Decimal(str(v).strip())
    except InvalidOperation:
        return None
    return d if d.is_finite() else None


def parse_time(raw, run_ts):
    t = text(raw)
    t = t.strip() if t is not None else None
    if t and ISO.match(t):
        z = t if re.search(r"(Z|[+-]\d{2}(:?\d{2})?)$", t) else t + "Z"
        try:
            value = dt.datetime.fromisoformat(z.replace(" ", "T"))
            return value.astimezone(UTC).replace(microsecond=0)
        except ValueError:
            return run_ts
    if t and re.match(r"^\d{1,15}$", t):
        return dt.datetime.fromtimestamp(int(t) / 1000, UTC).replace(microsecond=0)
    return run_ts


def parse_date(raw):
    """Returns (date or None, invalid)."""
    if raw is None:
        return None, False
    t = trim(text(raw))
    if t == "":
        return None, False
    if not DATE.match(t) or t[:4] == "0000":
        return None, True
    parts = [int(p) for p in t.split("-")] + [1, 1]
    try:
        return dt.date(parts[0], parts[1], parts[2]), False
    except ValueError:
        return None, True


def _id(v):
    return v if isinstance(v, str) and v != "" else (text(v) if v not in (None, "") and not isinstance(v, str) else None)


def playlist_docs(body: str):
    try:
        root = json.loads(body, parse_float=Decimal)
    except ValueError:
        return None
    if not isinstance(root, dict):
        return None
    if isinstance(root.get("playlists"), list):
        return [(i, d) for i, d in enumerate(root["playlists"]) if isinstance(d, dict)]
    return [(0, root)]


def feature_entries(body: str):
    try:
        root = json.loads(body, parse_float=Decimal)
    except ValueError:
        return None
    if isinstance(root, dict):
        entries = root.get("audio_features")
        return entries if isinstance(entries, list) else None
    return root if isinstance(root, list) else None


def _get(d, *path):
    for p in path:
        if not isinstance(d, dict):
            return None
        d = d.get(p)
    return d


def too_long(s, n):
    return s is not None and len(trim(s)) > n


def run_playlist_file(cat, path, body, run_ts):
    docs = playlist_docs(body)
    if docs is None:
        return
    items = []
    for pi, doc in docs:
        for ii, item in enumerate(_get(doc, "tracks", "items") or [] if isinstance(_get(doc, "tracks", "items"), list) else []):
            items.append((pi, ii, doc, item))
    artists, albums, tracks = {}, {}, {}
    for pi, ii, doc, item in items:
        track = item.get("track") if isinstance(item, dict) else None
        if not isinstance(track, dict):
            continue
        album = track.get("album") if isinstance(track.get("album"), dict) else None
        for a in (track.get("artists") or []) + ((album or {}).get("artists") or []):
            if isinstance(a, dict) and _id(a.get("id")) and a["id"] not in artists:
                artists[a["id"]] = a
        if album is not None and _id(album.get("id")) and album["id"] not in albums:
            albums[album["id"]] = album
        if _id(track.get("id")) and track["id"] not in tracks:
            tracks[track["id"]] = track

    def merge(table, key, values, keep_when_null=()):
        row = table.get(key)
        if row is None:
            table[key] = dict(values, created_at=run_ts, updated_at=run_ts)
            return
        new = dict(row)
        for c, v in values.items():
            if v is None and c in keep_when_null:
                continue
            new[c] = v
        if any(new[c] != row[c] for c in values):
            new["updated_at"] = run_ts
        table[key] = new

    for aid, a in artists.items():
        pop, fol = integral(text(a.get("popularity"))), integral(text(_get(a, "followers", "total")))
        if blank(a.get("name")) or (a.get("popularity") is not None and pop is None) or \
                (_get(a, "followers", "total") is not None and fol is None):
            continue
        pop, fol, name = pop if pop is not None else 0, fol if fol is not None else 0, trim(a["name"])
        if len(name) > 500 or not 0 <= pop <= 100 or fol < 0:
            continue
        merge(cat["artists"], aid, {"name": name, "popularity": pop, "followers": fol})
    for bid, b in albums.items():
        date, invalid = parse_date(b.get("release_date"))
        if blank(b.get("name")) or invalid:
            continue
        kind = trim(text(b.get("album_type"))) if b.get("album_type") is not None else ""
        kind = kind.lower() if kind else "album"
        name = trim(b["name"])
        if len(name) > 500 or kind not in ("album", "single", "compilation"):
            continue
        merge(cat["albums"], bid, {"name": name, "album_type": kind, "release_date": date},
              keep_when_null=("release_date",))
    for tid, t in tracks.items():
        dur, pop = integral(text(t.get("duration_ms"))), integral(text(t.get("popularity")))
        if blank(t.get("name")) or blank(text(t.get("duration_ms"))) or dur is None or \
                (t.get("popularity") is not None and pop is None):
            continue
        pop = pop if pop is not None else 0
        album_id = _id(_get(t, "album", "id")) if isinstance(t.get("album"), dict) else None
        explicit = {"true": True, "false": False}.get((text(t.get("explicit")) or "").strip().lower(), False)
        name = trim(t["name"])
        if len(name) > 500 or not 1 <= dur <= 4294967295 or not 0 <= pop <= 100:
            continue
        if album_id is not None and album_id not in cat["albums"]:
            continue
        merge(cat["tracks"], tid, {"name": name, "duration_ms": dur, "explicit": explicit,
                                   "popularity": pop, "album_id": album_id}, keep_when_null=("album_id",))
    folded = {}
    for pi, doc in docs:
        pid = doc.get("id")
        if not isinstance(pid, str) or pid == "" or blank(doc.get("name")):
            continue
        row = folded.setdefault(pid, {"name": None, "owner": None, "snapshot": None})
        owner = _get(doc, "owner", "id")
        for c, v in (("name", trim(doc.get("name"))), ("owner", owner if owner != "" else None),
                     ("snapshot", doc.get("snapshot_id"))):
            if v is not None:
                row[c] = v
    for pid, row in folded.items():
        if too_long(row["name"], 500) or too_long(row["owner"], 255) or too_long(row["snapshot"], 255):
            continue
        merge(cat["playlists"], pid, row, keep_when_null=("owner", "snapshot"))
    members = {}
    for pi, ii, doc, item in items:
        pid = doc.get("id")
        track = item.get("track") if isinstance(item, dict) else None
        tid = track.get("id") if isinstance(track, dict) else None
        if not (isinstance(pid, str) and pid and isinstance(tid, str) and tid):
            continue
        by = _get(item, "added_by", "id")
        members[(pid, tid)] = {"added_at": parse_time(item.get("added_at"), run_ts),
                               "added_by": by if by != "" else None, "position": ii}
    for (pid, tid), row in members.items():
        if pid not in cat["playlists"] or tid not in cat["tracks"]:
            continue
        old = cat["playlist_tracks"].get((pid, tid))
        cat["playlist_tracks"][(pid, tid)] = dict(row, created_at=old["created_at"] if old else run_ts)
    for tid, t in tracks.items():
        seen = {}
        for pos, a in enumerate(t.get("artists") or []):
            if isinstance(a, dict) and isinstance(a.get("id"), str) and a["id"] and a["id"] not in seen:
                seen[a["id"]] = pos
        for aid, pos in seen.items():
            if tid in cat["tracks"] and aid in cat["artists"]:
                cat["track_artists"][(tid, aid)] = {"artist_position": pos}


FEATURES = ("danceability", "energy", "valence", "tempo", "key", "mode")


def run_feature_file(cat, path, body, run_ts):
    entries = feature_entries(body)
    if entries is None:
        return
    folded = {}
    for e in entries:
        if not isinstance(e, dict) or not _id(e.get("id")):
            continue
        values = {c: (fraction(e.get(c)) if c not in ("key", "mode") else integral(text(e.get(c))))
                  for c in FEATURES}
        if any(e.get(c) is not None and values[c] is None for c in FEATURES):
            continue
        if values["tempo"] is not None and values["tempo"].quantize(Decimal("0.001"), ROUND_HALF_UP) > Decimal("999.999"):
            continue
        row = folded.setdefault(e["id"], {c: None for c in FEATURES})
        for c in FEATURES:
            if values[c] is not None:
                row[c] = values[c]
    for tid, row in folded.items():
        if tid not in cat["tracks"]:
            continue
        row = {c: v.quantize(Decimal("0.001"), ROUND_HALF_UP) if c in ("danceability", "energy", "valence", "tempo") and v is not None else v
               for c, v in row.items()}
        checks = [(row[c], 0, 1) for c in ("danceability", "energy", "valence")] + [(row["key"], -1, 11)]
        if any(v is not None and not lo <= v <= hi for v, lo, hi in checks):
            continue
        if row["tempo"] is not None and not (0 < row["tempo"] < Decimal("999.9995")):
            continue
        if row["mode"] is not None and row["mode"] not in (0, 1):
            continue
        values = row
        values = {("key_signature" if c == "key" else c): v for c, v in values.items()}
        old = cat["audio_features"].get(tid)
        if old is None:
            cat["audio_features"][tid] = dict(values, created_at=run_ts, updated_at=run_ts)
            continue
        new = dict(old)
        for c, v in values.items():
            if v is not None:
                new[c] = v
        if any(new[c] != old[c] for c in values):
            new["updated_at"] = run_ts
        cat["audio_features"][tid] = new


def ingest(catalog_rows: dict, playlist_files: list, feature_files: list, run_ts: dt.datetime) -> dict:
    """``catalog_rows`` maps table name to {key: row}; files are (path, body) pairs."""
    cat = {name: dict(rows) for name, rows in catalog_rows.items()}
    for path, body in sorted(playlist_files):
        run_playlist_file(cat, path, body, run_ts)
    for path, body in sorted(feature_files):
        run_feature_file(cat, path, body, run_ts)
    return cat
