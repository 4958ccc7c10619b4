"""Input report lines and their hand-computed expected alerts. Each vehicle is one test case."""

from roadwatch.operators.alerts import ACCIDENT, SECTION, SPEEDING

# Alert kind -> case name -> (input lines, expected alert lines).
CASES = {
    SPEEDING: {
        "below and at the limit": ("0,1,89,0,1,0,10,16100 0,2,90,0,1,0,10,16100", ""),
        "every report alerts": (
            "0,3,91,2,1,0,10,16100 30,3,100,2,1,0,10,17400",
            "0,3,2,91 30,3,2,100",
        ),
        "a repeated line": (
            "30,4,95,1,3,1,20,33000 30,4,95,1,3,1,20,33000",
            "30,4,1,95 30,4,1,95",
        ),
    },
    SECTION: {
        "first entry and last exit": (
            "0,1,65,0,1,0,52,1000 30,1,65,0,1,0,52,1900 60,1,65,0,1,0,54,2800 "
            "90,1,65,0,1,0,56,3700 120,1,65,0,1,0,56,4600 150,1,65,0,1,0,57,5500",
            "0,120,1,0,0,67.11",
        ),
        "the input ends inside": (
            "0,2,75,0,1,1,56,5000 30,2,75,0,1,1,54,4000 60,2,75,0,1,1,52,3000",
            "0,60,2,0,1,74.56",
        ),
        "just below the limit": ("0,3,99,0,1,0,52,0 30,3,99,0,1,0,56,804", ""),
        "just above it, whatever the gauge says": (
            "0,4,10,0,1,0,52,0 30,4,10,0,1,0,56,805",
            "0,30,4,0,0,60.02",
        ),
        "one end only": (
            "0,5,75,0,1,0,54,0 30,5,75,0,1,0,56,1000 60,5,75,0,1,0,56,2000 90,5,75,0,1,0,57,3000",
            "",
        ),
        "silent for 31 seconds": (
            "0,6,70,0,1,0,52,0 31,6,70,0,1,0,56,1000",
            "0,31,6,0,0,72.16",
        ),
        "silent for 32 seconds": ("0,7,70,0,1,0,52,0 32,7,70,0,1,0,56,1000", ""),
        "briefly outside": (
            "0,8,70,0,1,0,52,0 10,8,70,0,1,0,51,500 20,8,70,0,1,0,56,1000",
            "",
        ),
        "changes highway": ("0,9,70,0,1,0,52,0 30,9,70,1,1,0,56,1000", ""),
        "crosses twice": (
            "0,10,70,0,1,0,52,0 30,10,70,0,1,0,56,900 60,10,70,0,1,0,57,1800 "
            "90,10,70,0,1,0,52,0 120,10,70,0,1,0,56,1200",
            "0,30,10,0,0,67.11 90,120,10,0,0,89.48",
        ),
        "returns to its start": (
            "0,11,70,0,1,0,52,0 30,11,70,0,1,0,56,1000 60,11,70,0,1,0,52,0",
            "0,30,11,0,0,74.56",
        ),
        "no time passes": ("0,12,70,0,1,0,52,0 0,12,70,0,1,0,56,1000", ""),
        "appears inside and drives against its direction": (
            "0,13,70,0,1,0,54,2000 30,13,70,0,1,0,56,3000 60,13,70,0,1,0,52,2000",
            "30,60,13,0,0,74.56",
        ),
        "above the limit only before rounding": (
            "0,14,60,0,1,0,52,0 17,14,60,0,1,0,56,456",
            "0,17,14,0,0,60.00",
        ),
    },
    ACCIDENT: {
        "four equal positions": (
            " ".join(f"{t},1,0,2,1,1,10,16500" for t in range(0, 120, 30)),
            "0,90,1,2,10,1,16500",
        ),
        "six equal positions": (
            " ".join(f"{t},2,0,0,1,0,10,16600" for t in range(0, 180, 30)),
            "0,90,2,0,10,0,16600 30,120,2,0,10,0,16600 60,150,2,0,10,0,16600",
        ),
        "three equal positions": (
            " ".join(f"{t},3,0,0,1,0,10,16700" for t in range(0, 90, 30)),
            "",
        ),
        "moves a metre and back": (
            " ".join(
                f"{t},4,0,0,1,0,10,{16800 + (t == 60)}" for t in range(0, 150, 30)
            ),
            "",
        ),
        "speed, lane and silences don't matter": (
            "0,5,50,0,0,0,10,16900 500,5,50,0,1,0,10,16900 1000,5,50,0,2,0,10,16900 5000,5,50,0,3,0,10,16900",
            "0,5000,5,0,10,0,16900",
        ),
        "another segment in between": (
            "0,6,0,0,1,0,10,17000 30,6,0,0,1,0,10,17000 60,6,0,0,1,0,11,18000 90,6,0,0,1,0,10,17000 "
            "120,6,0,0,1,0,10,17000",
            "0,120,6,0,10,0,17000",
        ),
        "one line four times": ("0,7,0,0,1,0,10,17100 " * 4, "0,0,7,0,10,0,17100"),
        "changes direction": (
            " ".join(f"{t},8,0,0,1,{t // 60},10,17200" for t in range(0, 120, 30)),
            "",
        ),
    },
}


def input_lines(kind: str) -> list[str]:
    """Return the input lines of all cases for an alert kind, sorted by event time."""
    lines = [line for reports, _ in CASES[kind].values() for line in reports.split()]
    return sorted(lines, key=lambda line: int(line.split(",")[0]))


def alert_lines(kind: str) -> list[str]:
    return sorted(line for _, alerts in CASES[kind].values() for line in alerts.split())
