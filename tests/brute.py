"""Brute-force single-process versions of order-dependent jobs, written directly from their rules.

They read the Parquet files with pandas and loop over one session at a time,
so they are only meant for the small test scales.
"""

from __future__ import annotations

import os
from zoneinfo import ZoneInfo

import pandas as pd


def _local_dates(df: pd.DataFrame, clinics: pd.DataFrame) -> pd.Series:
    tz = df["clinic_id"].map(clinics.set_index("id")["timezone"])
    out = []
    for ts, z, d in zip(df["ts"], tz, df["session_date"]):
        if d is not None and not pd.isna(d):
            out.append(pd.Timestamp(d).date())
        elif isinstance(z, str):
            out.append(ts.tz_convert(ZoneInfo(z)).date())
        else:
            out.append(None)
    return pd.Series(out, index=df.index)


def load_commands(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    cmds = pd.read_parquet(os.path.join(data_dir, "commands.parquet"))
    clinics = pd.read_parquet(os.path.join(data_dir, "clinics.parquet"))
    cmds = cmds.sort_values(["cmd_id", "received_at"]).drop_duplicates("cmd_id", keep="first")
    cmds["session_date"] = _local_dates(cmds, clinics)
    return cmds, clinics


def live_board(data_dir: str, as_of) -> pd.DataFrame:
    """Waiting and serving tokens at the end of as_of, replaying opens, adds and calls only."""
    cmds, clinics = load_commands(data_dir)
    seeds = clinics.set_index("id")["default_avg_consult_secs"].to_dict()
    cmds = cmds[(cmds["session_date"] == as_of) & cmds["clinic_id"].isin(seeds.keys())]
    cmds = cmds[cmds["action"].isin(["open_session", "add_patient", "call_next"])]
    rows = []
    for (cid, day), g in cmds.groupby(["clinic_id", "session_date"]):
        g = g.sort_values(["ts", "cmd_id"])
        opened = False
        tokens = []  # dicts in issue order
        serving = None
        durations = []
        avg = int(seeds[cid])
        for r in g.itertuples():
            if r.action == "open_session":
                opened = True
                continue
            if not opened:
                continue
            if r.action == "add_patient":
                tokens.append({"id": r.cmd_id, "number": len(tokens) + 1, "name": r.name, "status": "waiting"})
            else:
                if serving is not None:
                    micros = (r.ts - serving["called"]) // pd.Timedelta(microseconds=1)
                    secs = (micros + 500_000) // 1_000_000
                    if secs == 0:
                        continue
                    serving["status"] = "done"
                    durations.append(secs)
                    serving = None
                waiting = [t for t in tokens if t["status"] == "waiting"]
                if waiting:
                    serving = waiting[0]
                    serving["status"] = "serving"
                    serving["called"] = r.ts
                    last = durations[-5:]
                    if last:
                        avg = (2 * sum(last) + len(last)) // (2 * len(last))
        live = [t for t in tokens if t["status"] in ("waiting", "serving")]
        for k, t in enumerate(live):
            ahead = None if t["status"] == "serving" else k
            rows.append({
                "clinic_id": cid, "session_date": day, "token_id": t["id"], "token_number": t["number"],
                "patient_name": t["name"], "status": t["status"], "tokens_ahead": ahead,
                "est_wait_seconds": None if ahead is None else ahead * avg,
            })
    return pd.DataFrame(rows)
