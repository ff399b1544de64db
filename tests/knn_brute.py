"""Brute-force nearest-neighbour means with NumPy, the expected values for the grid search."""

from __future__ import annotations

import numpy as np
import pandas as pd


def brute_force(pdf: pd.DataFrame, targets: list[str], k: int, exclude_self: bool = True) -> dict:
    """{(parcelid, year): {target: value}} computed over every pair."""
    out = {}
    for year, g in pdf.groupby("snapshot_year"):
        g = g.reset_index(drop=True)
        ids = g["parcelid"].to_numpy()
        xs = g["latitude"].to_numpy(dtype=float)
        ys = g["longitude"].to_numpy(dtype=float)
        located = ~(np.isnan(xs) | np.isnan(ys))
        for t in targets:
            vals = g[t].to_numpy(dtype=float)
            cmask = located & ~np.isnan(vals)
            cid, cx, cy, cv = ids[cmask], xs[cmask], ys[cmask], vals[cmask]
            for i in range(len(g)):
                key = (int(ids[i]), int(year))
                res = out.setdefault(key, {})
                if not located[i]:
                    res[t] = None
                    continue
                d2 = (xs[i] - cx) ** 2 + (ys[i] - cy) ** 2
                keep = cid != ids[i] if exclude_self else np.ones(len(cid), bool)
                order = np.lexsort((cid[keep], d2[keep]))[:k]
                dd, vv = d2[keep][order], cv[keep][order]
                if len(dd) == 0:
                    res[t] = None
                elif (dd == 0).any():
                    res[t] = float(vv[dd == 0].mean())
                else:
                    w = 1 / np.sqrt(dd)
                    res[t] = float((vv * w).sum() / w.sum())
    return out
