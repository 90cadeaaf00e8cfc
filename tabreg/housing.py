"""Columns, derived features and source CSV format for the house-value model."""

from tabreg.spec import TableSpec, distance, ratio

# Latitude and longitude of the point that `dist_center` is measured from.
STATE_CENTER = (36.7, -119.4)

# Maps source CSV headers to canonical column names.
CSV_COLUMNS = {
    "MedInc": "med_inc",
    "HouseAge": "house_age",
    "AveRooms": "ave_rooms",
    "AveBedrms": "ave_bedrms",
    "Population": "population",
    "AveOccup": "ave_occup",
    "Latitude": "latitude",
    "Longitude": "longitude",
    "MedHouseVal": "med_house_val",
}

# Saved models depend on these derived feature names, though three are misleading:
# `rooms_per_hh` is rooms per bedroom, `pop_per_hh` is the number of households, and
# `pop_density` duplicates `pop_per_hh`.
HOUSING = TableSpec(
    key=("block_id",),
    label="med_house_val",
    inputs=(
        "med_inc",
        "house_age",
        "ave_rooms",
        "ave_bedrms",
        "population",
        "ave_occup",
        "latitude",
        "longitude",
    ),
    derived=(
        ratio("rooms_per_hh", "ave_rooms", "ave_bedrms", digits=2),
        ratio("bedrooms_ratio", "ave_bedrms", "ave_rooms", digits=4),
        ratio("pop_per_hh", "population", "ave_occup", digits=2),
        distance("dist_center", "latitude", "longitude", STATE_CENTER, digits=4),
        ratio("pop_density", "population", "ave_occup", digits=2),
    ),
)

# Sorts a block's readings from oldest to newest. Null timestamps sort first.
READING_ORDER = ("surveyed_at", "record_id")
