"""Small edge-case test tables. All texts, files and pages are synthetic, and many are deliberately malformed."""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import cycle

from reviewlens.functions.behavior import BEHAVIOR_FEATURES

MONDAY = datetime(2024, 6, 24, tzinfo=UTC)
STOP_WORDS = ["the", "and", "is", "it"]
GENUINE_WORDS = "solid hinge quiet lid works fine sturdy the and is".split()
DECEPTIVE_WORDS = "AMAZING miracle buy now!! best ever fine the it".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}\r\n",
    "A",
    "N/A",
    "null",
    "???!!!\N{FULLWIDTH EXCLAMATION MARK}",
    "ÉAbC!! été naïve ΟΔΟΣ ДОБРО",
    "cafe\N{COMBINING ACUTE ACCENT} ½² 𝒳𝒴 𝒵 ⭐⭐ 👍🏽 日本語",
    "zero\N{ZERO WIDTH SPACE}width wide\N{EM SPACE}space next\x85line",
    ' "quoted", back\\slash \\" and_under it\'s\r\nsecond line\nthird ',
    "lone\rreturn",
    "the and is it",
    "solid the hinge, solid and hinge. SOLID hinge",
    "buy now miracle " * 700 + "sturdy",
]


def generate_reviews(dataset, count, first_id=1):
    """Generate reviews, a quarter of them deceptive, with text and metadata that both correlate with the label."""
    rng = random.Random(first_id)
    rows = []
    for review_id in range(first_id, first_id + count):
        label = int(review_id % 4 == 0)
        vocabulary = (
            DECEPTIVE_WORDS if label != (rng.random() < 0.12) else GENUINE_WORDS
        )
        rows.append(
            {
                "review_id": review_id,
                "dataset": dataset,
                "review_text": " ".join(rng.choices(vocabulary, k=rng.randint(3, 12))),
                "rating": rng.choice([1, 5, 5] if label else [3, 4, 4, 5]),
                "verified_purchase": int(rng.random() < (0.35 if label else 0.85)),
                "reviewer_id": f"R{rng.randint(1, 50)}",
                "product_id": rng.choice(["P1", "P1", "P2", "p2", "P3"]),
                "review_date": date(2022, 1, 1) + timedelta(days=rng.randint(0, 700)),
                "reviewer_review_count": rng.randint(1, 6 if label else 60),
                "label": label,
            }
        )
    return rows


def reviews():
    metadata = cycle(
        [
            (None, None, None, None),
            (-1, 2, 0, ""),
            (10, 0, 2**31 - 1, "P00000"),
            (3, 1, 7, "solo"),
        ]
    )
    edge_case_rows = [
        {
            "review_id": 1000 + i,
            "dataset": "retail",
            "review_text": text,
            **dict(
                zip(
                    [
                        "rating",
                        "verified_purchase",
                        "reviewer_review_count",
                        "product_id",
                    ],
                    next(metadata),
                )
            ),
            "label": label,
        }
        for i, (text, label) in enumerate(
            zip(EDGE_CASE_TEXTS * 2, cycle([0, 1, 0, 1, 0, None, -1]))
        )
    ]
    return [
        *generate_reviews("retail", 63),
        *generate_reviews("dining", 41, first_id=101),
        *edge_case_rows,
        *(
            {"review_id": 2000 + i, "dataset": "textless", "label": i % 2}
            for i in range(12)
        ),
        {
            "review_id": -5,
            "dataset": "a/b c",
            "review_text": "only one",
            "product_id": "P1",
            "label": 1,
        },
        {
            "review_id": 3000,
            "dataset": "unlabelled",
            "review_text": "solid lid",
            "rating": 2,
            "product_id": "P1",
        },
    ]


def make_split_node(kind, feature, threshold, left, right):
    return {
        "kind": kind,
        "feature": feature,
        "cut": threshold,
        "left_node": left,
        "right_node": right,
    }


def leaf(genuine_weight, deceptive_weight):
    return {
        "kind": "leaf",
        "genuine_weight": genuine_weight,
        "deceptive_weight": deceptive_weight,
    }


def deployed_models():
    """Build the saved model tables.

    ``retail`` has both models, ``dining`` has no random forest, ``textless`` has no terms and ``a/b c`` has only trees.
    """
    scaler = {
        "behavior_names": list(reversed(BEHAVIOR_FEATURES)),
        "behavior_means": [i / 2 for i in range(10)],
        "behavior_scales": [1.0 + i for i in range(10)],
    }
    coefficients = {
        "solid": -2.0,
        "hinge": -2.0,
        "solid hinge": -1.0,
        "miracle": 3.0,
        "buy now": 900.0,
        "été": 0.0,
    }
    coefficients |= {
        word: 0.1 * i - 0.7
        for i, word in enumerate("amazing best ever fine quiet lid 𝒳𝒴".split())
    }
    term_tree = [
        make_split_node("term", "miracle", 0.1, 2, 1),
        leaf(1.0, 9.0),
        make_split_node("term", "never saved", 0.0, 3, 4),
        leaf(7.0, 1.0),
        leaf(0.0, 5.0),
    ]
    behavior_tree = [
        make_split_node("behavior", "exclamation_count", 0.0, 1, 2),
        make_split_node("term", "solid hinge", 0.0, 3, 4),
        leaf(0.5, 4.0),
        make_split_node("behavior", "verified_purchase", -0.4, 5, 6),
        leaf(0.0, 0.0),
        leaf(1.0, 2.0),
        leaf(6.0, 1.0),
    ]
    trees = [
        ("retail", term_tree),
        ("retail", behavior_tree),
        ("textless", [leaf(0.0, 0.0)]),
        ("a/b c", term_tree),
    ]
    return {
        "stop_words": [{"word": word} for word in STOP_WORDS],
        "saved_models": [
            {"dataset": dataset, "intercept": 0.25, **scaler}
            for dataset in ("retail", "dining", "textless")
        ],
        "saved_terms": [
            dict(
                dataset=dataset,
                term=term,
                idf=1 + len(term) / 4,
                coefficient=coefficient,
                importance=len(term) % 3,
            )
            for dataset in ("retail", "dining")
            for term, coefficient in coefficients.items()
        ],
        "saved_trees": [
            dict(tree_id=i, dataset=dataset, nodes=tree)
            for i, (dataset, tree) in enumerate(trees)
        ],
    }


def cycle_scoring_settings():
    choices = [
        ("retail", "logistic_regression", 0.55),
        ("retail", "hybrid_rf", 0.3),
        ("dining", "logistic_regression", 0.8),
        ("retail", "hybrid_rf", 0.55),
        ("dining", "hybrid_rf", 0.55),
        ("retail", "naive_bayes", 0.55),
        ("elsewhere", "logistic_regression", 0.55),
    ]
    return cycle(
        dict(zip(["dataset", "model_key", "threshold"], choice)) for choice in choices
    )


def submissions():
    fields = ["review_text", "rating", "verified_purchase", "reviewer_review_count"]
    rows = [
        {
            "submission_id": i,
            "submitted_at": MONDAY + timedelta(hours=2 * i),
            **{name: review.get(name) for name in fields},
            **settings,
        }
        for i, (review, settings) in enumerate(zip(reviews(), cycle_scoring_settings()))
    ]
    return rows + rows[::9] + rows[:1] * 60


def predictions():
    scores = cycle(
        [
            "0.3000",
            "0.5500",
            "0.5499",
            "1.0000",
            "0.0000",
            "-0.1000",
            "7.0000",
            "0.5500",
            "0.8123",
        ]
    )
    feedback = cycle(["correct", None, "incorrect", "correct", None])
    rows = [
        {
            "id": f"id-{i:03d}",
            "review_text": (review.get("review_text") or "")[:2000],
            "predicted_label": "Deceptive" if i % 3 else "Genuine",
            "confidence_score": Decimal(next(scores)),
            "trust_score": Decimal(
                ["70.0", "69.9", "40.0", "39.9", "-600.0", "110.0", "55.5"][i % 7]
            ),
            "model_used": [
                "hybrid_rf",
                "logistic_regression",
                "naive_bayes",
                "hybrid_rf",
            ][i % 4],
            "dataset_used": review["dataset"],
            "source": ["manual", "url_scrape", "Manual"][i % 3],
            "product_asin": [None, "B000000001", "b000000001", ""][i % 4],
            "rating": review.get("rating"),
            "verified_purchase": [True, False, None][i % 3],
            "reviewer_review_count": review.get("reviewer_review_count"),
            "user_feedback": next(feedback),
            "created_at": MONDAY - timedelta(hours=i // 4 * 12, microseconds=i % 2),
        }
        for i, review in enumerate(reviews())
    ]
    return rows[::-1]


def feedback_events():
    events = [
        ("id-000", "incorrect", 1),
        ("id-001", "correct", 5),
        ("id-001", "incorrect", 5),
        ("id-001", "correct", 2),
        ("id-001", "Correct", 9),
        ("id-002", "incorrect", 1),
        ("id-004", None, 1),
        ("id-006", "correct", 200),
        ("ID-005", "correct", 1),
        ("id-005 ", "correct", 1),
        (None, "correct", 1),
        ("", "maybe", 1),
        *(
            ("id-009", ["correct", "incorrect"][hour % 2], hour % 7)
            for hour in range(30)
        ),
    ]
    rows = [
        {
            "feedback_id": i,
            "prediction_id": prediction_id,
            "feedback": feedback,
            "given_at": MONDAY + timedelta(hours=hours),
        }
        for i, (prediction_id, feedback, hours) in enumerate(events)
    ]
    return rows + rows[::3]


def submission_feedback():
    """Build submission feedback events. Submission 3 is scored, 0 is blank and 5 has no model."""
    events = [
        (3, "correct", 2),
        (3, "incorrect", 2),
        (3, "correct", 1),
        (3, "Correct", 9),
        (7, "correct", 1),
    ]
    events += [
        (8, None, 1),
        (0, "correct", 1),
        (5, "correct", 1),
        (None, "correct", 1),
        (9999, "incorrect", 1),
    ]
    rows = [
        {
            "feedback_id": i,
            "submission_id": submission_id,
            "feedback": feedback,
            "given_at": MONDAY + timedelta(days=days),
        }
        for i, (submission_id, feedback, days) in enumerate(events)
    ]
    return rows + rows[::2]


EDGE_CASE_FILES = [
    "review_text,rating\nsolid hinge,4\nbuy now miracle,5.9\n",
    '\N{ZERO WIDTH NO-BREAK SPACE}rating,note,review_text\r\n\r\n 2 ,x,"two\r\nlines, ""quoted"""\r\nfive\r\n',
    'review_text,review_text,product_id\nsay "hi",second,\n"",,P9\n \nN/A\n"closed"tail"s\nlone\rreturn',
    "review_text,rating,verified_purchase,reviewer_review_count\n,-3,1.,1234567890\nx,٤,+1,007\n,,,\n",
    "review_text\nnot scored\n",
    "review_text\nnot scored\n",
    "review_text\nnot scored\n",
    "review_text\n" + "".join(f"miracle number {i}\n" for i in range(300)),
    'review_text\n"' + 'very ""long"" ' * 20_000 + '"\n',
    None,
    "",
    "\n\r\n",
    "review_text\n",
    "Review_Text, review_text\na,b\n",
    "text\n",
    "review_text,rating\na,1,extra\n",
    'review_text\nfine\n"cut off in a quote\nmore',
    'review_text\n"ends with an escaped quote""',
]


def csv_uploads():
    return [
        {
            "upload_id": i,
            "uploaded_at": MONDAY,
            "file_name": "reviews.csv",
            "content": content,
            **settings,
        }
        for i, (content, settings) in enumerate(
            zip(EDGE_CASE_FILES, cycle_scoring_settings())
        )
    ]


def make_review_html(body, extra_html=""):
    return f'<div data-hook="review">{extra_html}<div><span data-hook="review-body">{body}</span></div></div>'


def make_rating_html(text, hook="review-star-rating"):
    return f'<i data-hook="{hook}"><span class="x a-icon-alt">{text}</span></i>'


def make_simple_page(review_count, word="solid"):
    return "<html><body>" + "".join(
        make_review_html(f"{word} hinge {i}") for i in range(review_count)
    )


EDGE_CASE_PAGE = "".join(
    [
        "<!DOCTYPE html><style>.captcha {}</style><p title='captcha'><li>unclosed</b>",
        f"<script>if (a < b) write('</p>{make_review_html('in a script')}')</script><!-- {make_review_html('captcha')} -->",
        make_review_html(
            "\n one &amp; two&nbsp;<br>three<!-- c -->four <b>5 < 6</b>",
            '<span class="a-profile-name-hint">no</span><span class="b a-profile-name">Ann <b>B.</b></span>'
            + make_rating_html("2.0 abroad", "cmps-review-star-rating")
            + make_rating_html("\n 4.5 of 5")
            + '<span data-hook="review-title">second</span><a data-hook="review-title"><span>first</span></a>'
            + '<span data-hook="avp-badge"></span>',
        ),
        make_review_html(" &nbsp; <img src='p.png'>"),
        '<div data-hook="review"><span>no body</span></div>',
        "<DIV title='a > b' DATA-HOOK=review><SPAN data-hook='review-body'>miracle!! <span>unclosed</DIV>outside",
        make_review_html(
            "miracle " * 13 + "12345 and more", make_rating_html("2,0 von 5")
        ),
        make_review_html(
            "bare",
            '<i data-hook="review-star-rating"></i>'
            + make_rating_html("1", "cmps-review-star-rating"),
        ),
        make_review_html(
            "zero",
            make_rating_html("0.9", "cmps-review-star-rating")
            + '<span class="a-profile-name"> </span>',
        ),
        '<div data-hook="review"><span data-hook="review-body">left open</span>',
        '<div data-hook="review"><span data-hook="avp-badge">ok</span><span data-hook="review-body">cut off',
    ]
)

# (URL, max reviews, fetches), where each fetch is (page number, minute offset, HTTP status, HTML).
EDGE_CASE_REQUESTS = [
    (
        "https://www.shop.test/dp/b08n5wrwnw",
        10,
        [(1, 0, 200, EDGE_CASE_PAGE), (2, 0, 503, None)],
    ),
    (
        "HTTP://SHOP.N.TEST/dp/short/PRODUCT/B08N5WRWNWX",
        None,
        [(1, 0, 200, EDGE_CASE_PAGE), (2, 0, 200, make_simple_page(12))],
    ),
    (
        "shop.example/?asin=AAAAAAAAAA&b=/dp/BBBBBBBBBB",
        30,
        [(1, 0, 200, make_simple_page(3)), (2, 0, 200, None)],
    ),
    ("x?y=1&ASIN=0123456789", 11, [(1, 0, 200, make_simple_page(16, "miracle"))]),
    ("/dp/AAAAAAAAAA", 5, [(1, 0, 200, make_simple_page(6))]),
    ("/dp/AAAAAAAAAA", 5, [(1, 0, 404, make_simple_page(6))]),
    ("/gp/product/AAAAAAAAAA", 20, [(1, 0, 200, make_simple_page(10))]),
    (
        "/dp/AAAAAAAAAA",
        20,
        [(1, 0, 200, "<p>nothing here"), (2, 0, 200, make_simple_page(2))],
    ),
    ("/dp/AAAAAAAAAA", 10, [(1, 9, None, None), (1, 0, 200, make_simple_page(2))]),
    (
        "/dp/AAAAAAAAAA",
        10,
        [
            (1, 4, 503, "busy"),
            (1, 4, 200, make_simple_page(4)),
            (1, 3, 200, make_simple_page(9)),
        ],
    ),
    (
        "/dp/AAAAAAAAAA",
        25,
        [
            (1, 0, 200, make_simple_page(10)),
            (2, 0, 200, "Enter the <b>characters</b> you see below"),
        ],
    ),
    ("/dp/AAAAAAAAAA", 10, [(1, 0, 200, make_review_html("solved a CAPT&#67;HA"))]),
    (
        "https://shop.test/product-reviews/B07XJ8C8F7",
        10,
        [(1, 0, 200, make_simple_page(1))],
    ),
    ("/dp/\N{KELVIN SIGN}AAAAAAAAA", 10, []),
    ("", None, []),
    (None, 30, []),
]


def scrape_requests():
    return [
        {
            "request_id": i,
            "requested_at": MONDAY,
            "url": url,
            "max_reviews": max_reviews,
            **settings,
        }
        for i, ((url, max_reviews, _), settings) in enumerate(
            zip(EDGE_CASE_REQUESTS, cycle_scoring_settings())
        )
    ]


def fetched_pages():
    fetches = [
        (request_id, *fetch)
        for request_id, (_, _, attempts) in enumerate(EDGE_CASE_REQUESTS)
        for fetch in attempts
    ]
    return [
        {
            "fetch_id": i,
            "request_id": request_id,
            "page_number": page_number,
            "fetched_at": MONDAY + timedelta(minutes=minute),
            "http_status": status,
            "html": html,
        }
        for i, (request_id, page_number, minute, status, html) in enumerate(fetches)
    ]


def build_edge_case_tables():
    builders = [
        reviews,
        submissions,
        predictions,
        feedback_events,
        csv_uploads,
        scrape_requests,
        fetched_pages,
    ]
    return {
        build.__name__: build() for build in (*builders, submission_feedback)
    } | deployed_models()
