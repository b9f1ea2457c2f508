"""Two hand-written input files, with one line per rule, and the expected output rows for each layer.

All customers and purchases are synthetic test data.
"""

from tests.support import PROFILE_HEADER, TRANSACTION_HEADER

PROFILE_LINES = [
    PROFILE_HEADER,
    "1,Ann,Lee,ann@x.example,2024-01-05",
    "1,Ann,Lee-Kay,ann2@x.example,2024-03-01",
    "2,Bob,Ray,bob@x.example,2024-02-10",
    "2,Bob,Ray,null,2024-05-01",
    "3,Cy,Doe,,2024-02-02",
    "4,Di,Fox,NULL,2024-02-03",
    "5,Ed,Gum,ed@x.example,2024/02/03",
    "6,Flo,Hay,flo@x.example,2024-02-03 10:15:00",
    "7,Gil,Ivy,gil@x.example,2024-9-1",
    "7,Gil,Ivy,gil9@x.example,2024-10-1",
    '8,"Hal,Jet",hal@x.example,2024-02-03',
    "9,Ian,Kin,ian@x.example,a-b-c",
    "10,Jo,Low,jo@x.example,2024-02-03,extra",
    "11,Kim,Mae,kim@x.example,2024-02-03-1",
    "12, Lou ,Nob,lou@x.example,2024-02-03",
    "13,Max,Orr,a@x.example,2024-04-04",
    "13,Max,Orr,b@x.example,2024-04-04",
]

CLEAN_PROFILES = [
    ("1", "Ann", "Lee-Kay", "ann2@x.example", "2024-03-01", "2024", "03", "01"),
    ("3", "Cy", "Doe", "", "2024-02-02", "2024", "02", "02"),
    ("4", "Di", "Fox", "NULL", "2024-02-03", "2024", "02", "03"),
    (
        "6",
        "Flo",
        "Hay",
        "flo@x.example",
        "2024-02-03 10:15:00",
        "2024",
        "02",
        "03 10:15:00",
    ),
    ("7", "Gil", "Ivy", "gil@x.example", "2024-9-1", "2024", "9", "1"),
    ("8", '"Hal', 'Jet"', "hal@x.example", "2024-02-03", "2024", "02", "03"),
    ("9", "Ian", "Kin", "ian@x.example", "a-b-c", "a", "b", "c"),
    ("10", "Jo", "Low", "jo@x.example", "2024-02-03", "2024", "02", "03"),
    ("12", " Lou ", "Nob", "lou@x.example", "2024-02-03", "2024", "02", "03"),
    ("13", "Max", "Orr", "b@x.example", "2024-04-04", "2024", "04", "04"),
]

TRANSACTION_LINES = [
    TRANSACTION_HEADER,
    "t1,1,2024-01-05 10:00:00,1000,Food",
    "t2,1,2024-01-06 11:30:00,1000.01,Toys & Games!",
    "t3,3,2024-02-01,0,  Books-",
    "t4,3,2024-02-02 00:00:00,1000000,Home",
    "t5,3,2024-02-02 00:00:00,1000000.01,Home",
    "t6,4,2024-02-03 00:00:00,-0.01,Home",
    "t8,6,2024-03-01 00:00:00,5.5,Alpha",
    "t8,6,2024-02-01 00:00:00,7.5,Beta",
    "t9,6,2024-03-02 00:00:00, 12.5 ,Food -",
    "t10,99,2024-03-03 00:00:00,1e3,Café",
    "t11,12,2024-03-04 00:00:00,20.25,Zed",
    "t11,12,2024-03-05 00:00:00,abc,Aaa",
    "t12,13,2024-03-06-x 00:00:00,1.10,A",
    "t13,13,x,2000000,B",
]

CLEAN_TRANSACTIONS = [
    ("t1", "1", "2024-01-05 10:00:00", 1000.0, "Food", False, "2024", "01", "05"),
    (
        "t2",
        "1",
        "2024-01-06 11:30:00",
        1000.01,
        "Toys  Games",
        True,
        "2024",
        "01",
        "06",
    ),
    ("t3", "3", "2024-02-01", 0.0, "Books", False, "2024", "02", "01"),
    ("t4", "3", "2024-02-02 00:00:00", 1000000.0, "Home", True, "2024", "02", "02"),
    ("t8", "6", "2024-02-01 00:00:00", 7.5, "Beta", False, "2024", "02", "01"),
    ("t9", "6", "2024-03-02 00:00:00", 12.5, "Food ", False, "2024", "03", "02"),
    ("t10", "99", "2024-03-03 00:00:00", 1000.0, "Caf", False, "2024", "03", "03"),
    ("t11", "12", "2024-03-04 00:00:00", 20.25, "Zed", False, "2024", "03", "04"),
    ("t12", "13", "2024-03-06-x 00:00:00", 1.1, "A", False, "2024", "03", "06"),
]

CUSTOMER_TOTALS = {
    "3": 1000000.0,
    "1": 2000.01,
    "99": 1000.0,
    "12": 20.25,
    "6": 20.0,
    "13": 1.1,
}

SPENDING = [(*profile, CUSTOMER_TOTALS.get(profile[0])) for profile in CLEAN_PROFILES]
