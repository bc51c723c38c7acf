"""Row-level features of the imputed origination values (no aggregation, no shuffle)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanscope.functions.columns import EPS, flag

HIGH_DTI = 43
MID_DTI = 36
LOW_CREDIT_SCORE = 650
HIGH_LTV = 95


def _c(df: DataFrame, name: str) -> Column:
    return F.col(name).cast("double")


def static_interaction_columns(df: DataFrame) -> dict[str, Column]:
    return {
        "LTV_x_DTI": _c(df, "OriginalLTV") * _c(df, "OriginalDTI"),
        "UPB_per_CreditScore": _c(df, "OriginalUPB") / (_c(df, "CreditScore") + 1 + EPS),
        "InterestRate_x_LTV": _c(df, "OriginalInterestRate") * _c(df, "OriginalLTV"),
    }


def single_borrower(df: DataFrame) -> Column:
    if "NumberOfBorrowers" not in df.columns:
        return F.lit(0)
    return flag(F.col("NumberOfBorrowers") == 1)


def risk_flag_columns(df: DataFrame) -> dict[str, Column]:
    return {
        "Single_Borrower_Flag": single_borrower(df),
        "High_DTI_and_Low_CreditScore_Flag": flag((F.col("OriginalDTI") > HIGH_DTI) & (F.col("CreditScore") < LOW_CREDIT_SCORE)),
        "High_LTV_Flag": flag(F.col("OriginalLTV") >= HIGH_LTV),
    }


def debt_flag_columns(df: DataFrame) -> dict[str, Column]:
    dti = F.col("OriginalDTI")
    return {
        "DTI_HighRisk_Flag": flag(dti > HIGH_DTI),
        "DTI_MidRisk_Flag": flag((dti > MID_DTI) & (dti <= HIGH_DTI)),
        "Borrowers_Risk_Flag": single_borrower(df),
    }


def debt_burden_columns(df: DataFrame) -> dict[str, Column]:
    b = _c(df, "NumberOfBorrowers")
    return {
        "BorrowerCount_Ajusted_DTI": _c(df, "OriginalDTI") / F.sqrt(F.when(b.isNull(), None).when(b < 1, 1.0).otherwise(b)),
        "Affordability_Index": (_c(df, "OriginalDTI") / HIGH_DTI) * (_c(df, "OriginalLTV") / 80.0),
    }


def static_interactions(df: DataFrame) -> DataFrame:
    return df.withColumns(static_interaction_columns(df))


def risk_flags(df: DataFrame) -> DataFrame:
    return df.withColumns({k: v.cast("int") for k, v in risk_flag_columns(df).items()})


def debt_flags(df: DataFrame) -> DataFrame:
    return df.withColumns({k: v.cast("int") for k, v in debt_flag_columns(df).items()})


def debt_burden(df: DataFrame) -> DataFrame:
    return df.withColumns(debt_burden_columns(df))
