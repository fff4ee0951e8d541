"""Shared labels, years and constants for vehicle data harmonization."""

from seamline.grid import Grid

# The energy model's year grid and the anchor year, where the source switches from simulation to outlook.
GRID = Grid(2005, 2100, 5)
ANCHOR_YEAR = 2023
YEAR_COLUMNS = {year: f"y{year}" for year in GRID.points}
REVISED_GRID = GRID.until(2050)
REVISED_YEAR_COLUMNS = {year: YEAR_COLUMNS[year] for year in REVISED_GRID.points}

# The US GDP price deflator (2009 = 100) for the dollar years of the model and the two sources.
PRICE_LEVELS = {2005: 91.988, 2022: 133.636, 2023: 138.444}
MODEL_DOLLAR_YEAR = 2005
OUTLOOK_DOLLAR_YEAR = 2022
SIMULATION_DOLLAR_YEAR = 2023

# The model's variables and their units. Other costs are a fixed share of the purchase cost.
PURCHASE_COST = "Capital costs (purchase)"
OTHER_COST = "Capital costs (other)"
INTENSITY = "intensity"
OTHER_COST_SHARE = 0.09
UNITS = {PURCHASE_COST: "2005$/veh", OTHER_COST: "2005$/veh", INTENSITY: "MJ/vkm"}

# The two variables measured by both sources, mapped to their column names in wide tables.
MEASURES = {PURCHASE_COST: "purchase_cost", INTENSITY: "intensity"}

# The model's sector and mode labels for cars.
SECTOR = "Passenger"
MODE = "LDV_4W"
SUPPLY_SECTOR = "trn_pass_road_LDV_4W"

# Source vehicle classes mapped to model size classes. No source covers light trucks, so they reuse large-car values.
LARGE_CAR = "Large Car"
LIGHT_TRUCK = "Light Truck and SUV"
SIZE_CLASSES = {
    "Compact": "Compact Car",
    "Midsize": "Midsize Car",
    "Midsize SUV": LARGE_CAR,
    "Pickup": LARGE_CAR,
    "Small SUV": LARGE_CAR,
}

# Fuel by technology. Unlisted technologies default to natural gas.
ELECTRICITY = "Electricity"
FUELS = {
    "BEV": ELECTRICITY,
    "FCEV": "Hydrogen",
    "Liquids": "Liquids",
    "Hybrid Liquids": "Liquids",
}
DEFAULT_FUEL = "Natural Gas"
CONVENTIONAL_TECHNOLOGY = "Liquids"

# Outlook vehicles and metrics used by the model, mapped to model technologies and variables.
OUTLOOK_TECHNOLOGIES = {
    "Battery Electric Vehicle (200-mile range)": "BEV",
    "Battery Electric Vehicle (300-mile range)": "BEV",
    "Battery Electric Vehicle (400-mile range)": "BEV",
    "Hydrogen Fuel Cell Electric Vehicle": "FCEV",
    "Gasoline Power Split Hybrid Electric Vehicle": "Hybrid Liquids",
    "Gasoline ICE Vehicle (spark ignition with turbo)": "Liquids",
    "Compressed Natural Gas Conventional Vehicle": "NG",
}
OUTLOOK_VARIABLES = {
    "Modeled Vehicle Price (2022$)": PURCHASE_COST,
    "Fuel Economy (mi/gge)": INTENSITY,
}
PRICE_METRIC = r"\AModeled Vehicle Price \(([0-9]{4})\$\)\z"

# Outlook scenarios mapped to column names, and model scenarios mapped to the factor each applies.
SCENARIO_COLUMNS = {
    "Mid": "mid",
    "Advanced": "advanced",
    "Conservative": "conservative",
}
BASE_SCENARIO = "MidTech"
HIGH_SCENARIO = "HiTech"
SCENARIO_FACTORS = {HIGH_SCENARIO: "advanced_factor", "IRA": "conservative_factor"}

# Model variables mapped to their names in the control table.
CONTROL_VARIABLES = {PURCHASE_COST: "input.cost", INTENSITY: "coefficient"}

# Key columns that identify a row or series in each table type.
VEHICLE_KEYS = ["region", "size_class", "technology"]
SERIES_KEYS = [*VEHICLE_KEYS, "variable"]
ASSUMPTION_LABELS = [
    "region",
    "sector",
    "mode",
    "size_class",
    "technology",
    "fuel",
    "variable",
    "unit",
]
CONTROL_LABELS = [
    "region",
    "scenario",
    "supplysector",
    "subsector",
    "technology",
    "variable",
    "value",
]
RAW_OUTLOOK_KEYS = [
    "region",
    "vehicle_weight_category",
    "scenario",
    "vehicle_class",
    "vehicle_detail",
    "metric",
]
PEER_KEYS = ["vehicle_class", "powertrain", "year"]
