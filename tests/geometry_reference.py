"""Independent exact geometry for tests: convex clipping and the shoelace formula."""

from __future__ import annotations

import math


def shoelace(pts):
    a = 0.0
    n = len(pts)
    for i in range(n):
        x1, y1 = pts[i]
        x2, y2 = pts[(i + 1) % n]
        a += x1 * y2 - x2 * y1
    return a / 2.0


def clip_convex(subject, window):
    """Sutherland-Hodgman clip of any ring by a convex anticlockwise window."""
    out = list(subject)
    if out and out[0] == out[-1]:
        out = out[:-1]
    m = len(window)
    for j in range(m):
        a, b = window[j], window[(j + 1) % m]
        inp, out = out, []
        if not inp:
            break

        def inside(p):
            return (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0]) >= 0

        def cross(p, q):
            dx, dy = q[0] - p[0], q[1] - p[1]
            ex, ey = b[0] - a[0], b[1] - a[1]
            t = ((a[0] - p[0]) * ey - (a[1] - p[1]) * ex) / (dx * ey - dy * ex)
            return (p[0] + t * dx, p[1] + t * dy)

        for i in range(len(inp)):
            cur, nxt = inp[i], inp[(i + 1) % len(inp)]
            if inside(cur):
                out.append(cur)
                if not inside(nxt):
                    out.append(cross(cur, nxt))
            elif inside(nxt):
                out.append(cross(cur, nxt))
    return out


def square(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1)]


def polygon_cell_area(rings, cell):
    """Area of (first ring minus the others) inside a convex cell, any orientation."""
    total = 0.0
    for k, ring in enumerate(rings):
        a = abs(shoelace(clip_convex(ring, cell)))
        total += a if k == 0 else -a
    return total


def haversine_km(lon1, lat1, lon2, lat2, r=6371.0):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = p2 - p1, math.radians(lon2 - lon1)
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * r * math.asin(min(1.0, math.sqrt(h)))


def point_in_rings(x, y, rings):
    inside = False
    for ring in rings:
        n = len(ring)
        for i in range(n):
            (x1, y1), (x2, y2) = ring[i], ring[(i + 1) % n]
            if (y1 > y) != (y2 > y):
                xc = x1 + (y - y1) * (x2 - x1) / (y2 - y1)
                if xc > x:
                    inside = not inside
    return inside


def distance_to_rings_km(x, y, rings, steps=400):
    """Great-circle distance to the boundary, by dense sampling along each edge."""
    best = float("inf")
    for ring in rings:
        n = len(ring)
        for i in range(n):
            (x1, y1), (x2, y2) = ring[i], ring[(i + 1) % n]
            for k in range(steps + 1):
                t = k / steps
                best = min(best, haversine_km(x, y, x1 + t * (x2 - x1), y1 + t * (y2 - y1)))
    return best
