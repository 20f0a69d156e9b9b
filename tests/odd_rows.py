"""Edge-case test rows. All data, including the malformed text, is synthetic."""

from itertools import combinations, pairwise, product

from tests.support import utc_timestamp, end, link

INT_MAX = 2**31 - 1

EDGE_CASE_JSON = [
    '{"tier":"gold","count":7,"digits":"7","nested":{"tier":"inner"},"list":["x"],"flag":true,"none":null}',
    '{"tier":"","":"nameless","quote":"say \\"hi\\"\\\\","escaped":"\\u00e9\\n"}',
    ' { "padded" : "yes" } ',
    '{"trailing":"text"} x',
    '{"first":"a"}{"second":"b"}',
    '{"closed":"early"}]',
    '{"one":"a"},{"end":"b"}',
    '{"cut":"of',
    "{'single':'quotes'}",
    '[{"in":"array"}]',
    '"text"',
    "null",
    "",
]
EDGE_CASE_DAYS = [
    "20240401",
    "20240630",
    "20240331",
    "20240701",
    "20240431",
    "20240229",
    "20230229",
    "00000000",
    "00000101",
]
EDGE_CASE_DAYS += [
    "00010101",
    "99991231",
    "2024041",
    "202404011",
    "20240401\n",
    " 20240401",
    "２０２４０４０１",
    "",
    None,
]

_LINKS = [
    # Invalid endpoints, and valid ones that look invalid.
    link((None, "x"), "phone=1"),
    link("=x", ("phone", None)),
    link("account=erase-me", "phone="),
    link("a::p=q", "account=erase-me"),
    link("a=p::q", "account=erase-me"),
    link("account=erase-me", "account=erase-me"),
    link("a=:", "a= "),
    # Tie-breaking and sort order: one value under two types, a type that prefixes another, and UTF-8 vs. UTF-16 order.
    link("card=same", "login=same"),
    link("tv=z", "tv2=a"),
    link("tv=z", "account=tv-1"),
    link("tv2=a", "account=tv-2"),
    link("name=\uff5e", "name=\U0001f600"),
    link("name=e\u0301", "email=decomposed@x.test"),
    link("name=\u00e9", "email=composed@x.test"),
    link("cookie=" + "long" * 500, 'name= a,"b"\\;\r\nc '),
    # Normalization: case, whitespace and formatting variants.
    link(" PHONE =+1 (555) 01-00", "Account=\u00c4B "),
    link("phone=15550100", "account=\u00c4b"),
    link("phone=no digits", "account=\tAB"),
    # Timestamps on either side of the run and snapshot cutoffs.
    link("account=old", "phone=old", "2024-05-31T23:59:59.999999"),
    link("account=other", "phone=other", "2024-01-31T23:59:59.999999"),
    link(
        "account=old", "phone=other", "2024-06-01T00:00:00", source="ext.partner_feed"
    ),
    link("account=late", "phone=late", "2024-07-01T00:00:00", source=None, group=None),
    link("account=late", "email=late@x.test", "1969-12-31T23:59:59", group=""),
    # An identity whose ID changes and then reverts to the original.
    link("card=a", "card=b", "2024-01-10"),
    link("card=a", "card=a", "2024-02-10"),
    link("card=b", "card=b", "2024-03-10"),
    *(
        link("account=tags", "cookie=tags", label=label)
        for label in ["a, a ,A", ",,", "", " ", "a,\ta", None]
    ),
    *(link("account=json", "cookie=json", json=text) for text in EDGE_CASE_JSON),
    *(
        link(f"account=day-{n}", "cookie=days", "2024-04-08T23:30:00", day=day)
        for n, day in enumerate(EDGE_CASE_DAYS)
    ),
    # A long chain between two accounts, a dense ring with a tail, and a hub exactly at the degree threshold.
    *(
        link(*pair)
        for pair in pairwise(
            ["account=near", *(f"cookie=chain-{n}" for n in range(121)), "account=far"]
        )
    ),
    *(
        link(f"account=ring-{a}", f"device=ring-{d}")
        for a, d in product(range(4), range(3))
    ),
    *(
        link(f"wallet=strip-{a}", f"wallet=strip-{b}")
        for a, b in combinations(range(9), 2)
        if b - a < 3
    ),
    link("wallet=strip-0", "device=ring-0"),
    *(link(f"account=guest-{n}", "device=kiosk") for n in range(10)),
    *(link(f"phone=guest-{n}", "device=almost-a-hub") for n in [*range(9), 3, 3]),
]

_LINES = [
    "",
    " \t ",
    ";;;;;;;;",
    "only one field",
    "a;007;b;null",
    'a;"x;y";b;" z ";"";{"k":"v;w"};20240101;g;s;dropped;too',
    'a; "not enclosed";b;back\\slash;it"s',
    "#a;1;b;2;;;;;",
    "a,1,b,2",
    "left_type;left_value;right_type;right_value",
    "a:x;1;b;\U0001f600",
    *(f"step;{n};step;{n + 1}" for n in range(150)),
]

_REVIEWS = [
    ("account=near", "account=far", False, "2024-02-01"),
    ("cookie=chain-7", "cookie=chain-60", False, "2024-02-01"),
    ("account=guest-1", "account=guest-1", False, "2024-02-01"),
    ("account=nobody", "account=nobody", False, "2024-02-01"),
    ("a::p=q", "account=erase-me", False, "2024-02-01"),
    ("account=guest-2", "device=kiosk", True, "2024-06-01"),
    ("device=kiosk", "account=guest-2", False, "2024-06-01"),
    ("device=kiosk", "account=guest-2", None, "2024-06-02"),
    ("account=tags", "account=nobody", True, "2024-02-01"),
    ("account=nobody", "account=json", True, "2024-02-01"),
    ("card=same", "card=a", True, "2024-02-01"),
]

_EVENTS = [
    ("account=tags", "web", "2024-03-01T23:10:00", 5),
    ("cookie=tags", None, "2024-03-01T23:40:00", None),
    ("cookie=tags", "app", "2024-03-02T00:10:00.000001", -5),
    ("account=tags", "web", "2024-03-02T00:10:00.000001", 2**40),
    ("account=tags", "web", None, 1),
    ("account=timeless", "web", None, None),
    ("account=unlinked", "", "1969-12-31T23:50:00", None),
    ("account=unlinked", "", "1970-01-01T00:10:00", None),
    ("a::p=q", "web", "2024-03-01", 1),
    ("phone=", "web", "2024-03-01", 1),
]

_REQUESTS = [
    "account=erase-me",
    "a=p::q",
    "a::p=q",
    "device=kiosk",
    "account=guest-4",
    "phone=guest-4",
    "phone=",
]
_REQUESTS += [
    "account=nobody",
    ("phone", None),
    "device=0000000000000000",
    "account=erase-me",
]

_FIRST_ID = 10**9

EDGE_CASE_ROWS = {
    "id_links": _LINKS,
    "link_lines": [(_FIRST_ID + n, "odd.txt", line) for n, line in enumerate(_LINES)],
    "weighted_links": [
        *[("a", "big", INT_MAX, "b", "big", -INT_MAX, None, None, INT_MAX)] * 3,
        ("a", "even", None, "b", "even", 0, None, None, None),
        ("b", "even", 0, "a", "even", None, None, None, -10),
        ("a", "against", 1, "b", "against", 1, None, None, -1),
        ("a", "self", 3, "a", "self", 4, None, None, 20),
    ],
    "graph_vertices": [
        (-(2**63), "a", "least id", 5),
        (2**63 - 1, "a", "greatest id", INT_MAX),
        (-1, "a", "", 0),
        (1, "a", "twice", 1),
        (2, "a", "twice", 2),
        (3, "a::p", "q", -4),
        (4, "a", "p::q", 7),
        (5, "b", "collides", INT_MAX),
        (5, "b", "collides", INT_MAX),
        (5, "a", "collides", INT_MAX),
        (6, None, "untyped", 1),
        *((1000 + n, "step", f"{n:03d}", 10) for n in range(0, 330, 110)),
    ],
    "graph_edges": [
        (-(2**63), -1),
        (-1, 2**63 - 1),
        (-1025, -(2**63)),
        (1, 5),
        (5, 1),
        (7, 7),
        (8, 9),
        *((1000 + n, 1001 + n) for n in range(330)),
    ],
    "account_records": [
        (_FIRST_ID, None, "Guest", ["1"], None, None, utc_timestamp("2024-03-01")),
        (
            _FIRST_ID + 1,
            "bare",
            None,
            [],
            [None, ""],
            [None, {"device_id": None}],
            utc_timestamp("2024-03-01"),
        ),
        (
            _FIRST_ID + 2,
            "twice",
            "",
            ["2", "2"],
            ["2"],
            [{"device_id": "2"}],
            utc_timestamp("2024-03-01"),
        ),
    ],
    "id_activity": [
        (
            _FIRST_ID + n,
            *end(identifier),
            channel,
            event_time and utc_timestamp(event_time),
            amount,
        )
        for n, (identifier, channel, event_time, amount) in [
            *enumerate(_EVENTS),
            *enumerate(_EVENTS),
        ]
    ],
    "id_requests": [
        (_FIRST_ID - n, request_type, *end(identifier), utc_timestamp("2024-06-01"))
        for n, (request_type, identifier) in enumerate(
            product(["lookup", "erase"], _REQUESTS)
        )
    ],
    "link_reviews": [
        (_FIRST_ID + n, *end(left), *end(right), verdict, utc_timestamp(reviewed_at))
        for n, (left, right, verdict, reviewed_at) in enumerate(_REVIEWS)
    ],
    "id_types": [("a", 1023, INT_MAX), ("b", 1024, -1), ("step", 0, 4)],
    "blocked_ids": [
        (None, "kiosk", None),
        ("a::p", "q", "has the key of a usable identifier"),
    ],
}
