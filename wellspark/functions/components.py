"""The seven natural gas liquid components and their constants."""

from __future__ import annotations

#: Components in the order every job lists them.
COMPONENTS = ("C2", "C3", "iC4", "nC4", "iC5", "nC5", "C6Plus")

#: Components counted by the "without ethane" variants.
WITHOUT_ETHANE = COMPONENTS[1:]

#: Variant suffixes: all seven components, or all but ethane.
VARIANTS = {"w_Ethane": COMPONENTS, "wo_Ethane": WITHOUT_ETHANE}

#: Gas lab sample column holding each component's liquid content, gal/Mcf.
GAS_COLUMNS = {
    "C2": "Ethane_C2_Dry",
    "C3": "Propane_C3_Dry",
    "iC4": "Isobutane_iC4_Dry",
    "nC4": "n_Butane_nC4_Dry",
    "iC5": "Isopentane_iC5_Dry",
    "nC5": "n_Pentane_nC5_Dry",
    "C6Plus": "Hexanes_Plus_C6Plus_Dry",
}

#: Heating value column of the gas lab samples, BTU per cubic foot.
HEATING_VALUE = "Heating_Value_Dry"

#: Shrink factors in scf of gas per gallon of liquid, GPA Standard 2145-09
#: rebased from 14.696 to 14.73 psia; in component order C2 .. C6Plus.
SHRINK_SCF_PER_GAL = {
    "C2": 37.40146965,
    "C3": 36.30700177,
    "iC4": 30.56628323,
    "nC4": 31.72759647,
    "iC5": 27.35072261,
    "nC5": 27.5941594,
    "C6Plus": 24.32372573,
}

#: The same in Mcf of gas per gallon of liquid.
SHRINK_MCF_PER_GAL = {c: v / 1000 for c, v in SHRINK_SCF_PER_GAL.items()}

#: Gallons per barrel and Mcf per MMcf, used to turn GPM into a yield.
GALLONS_PER_BBL = 42.0
MCF_PER_MMCF = 1000.0

#: Mcf of gas per barrel of oil equivalent.
MCF_PER_BOE = 6.0

#: Columns of the monthly gas analysis, in output order.
QUALITY_COLUMNS = ("BTU", *(f"{c}_WH" for c in COMPONENTS), "GPM_WH", "NGLYield_WH")

#: Condensate measures carried next to the gas analysis.
CONDENSATE_COLUMNS = ("Shrinkage_Factor_Stock_Tank_Liquid", "API_Gravity_Separator_Liquid")

#: Recovery factor columns.
RF_COLUMNS = tuple(f"{c}_RF" for c in COMPONENTS)
