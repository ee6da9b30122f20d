"""Plain-Python token-set score, the brute-force reference for the native expression."""

import re


def token_set(s1, s2):
    def proc(s):
        s = "".join(ch for ch in (s or "") if not 128 <= ord(ch) <= 255)
        return re.sub(r"(?u)\W", " ", s).lower().strip()

    def lcs(a, b):
        prev = [0] * (len(b) + 1)
        for ca in a:
            cur = [0]
            for j, cb in enumerate(b):
                cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
            prev = cur
        return prev[-1]

    def r(a, b):
        if not a or not b:
            return 0
        return round(200 * lcs(a, b) / (len(a) + len(b)))

    t1, t2 = set(proc(s1).split()), set(proc(s2).split())
    if not t1 or not t2:
        return 0
    i = " ".join(sorted(t1 & t2))
    a = (i + " " + " ".join(sorted(t1 - t2))).strip()
    b = (i + " " + " ".join(sorted(t2 - t1))).strip()
    return max(r(i, a), r(i, b), r(a, b))
