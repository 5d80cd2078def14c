"""Declared schemas and key constraints for the twelve source extracts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
HOURS = DecimalType(9, 3)
POINTS = DecimalType(12, 3)
MONEY = DecimalType(12, 2)


def struct_of(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "persons": struct_of(
        pidm=LONG,
        id=TEXT,
        citz_code=TEXT,
        natn_code_legal=TEXT,
        gender=TEXT,
        birth_date=DATE,
        ethn_hd=TEXT,
        ethn_c=TEXT,
        ethn_rc=TEXT,
        addresses=ArrayType(struct_of(atyp=TEXT, stat_code=TEXT, natn_code=TEXT)),
    ),
    "census": struct_of(
        id=TEXT,
        census_year=INT,
        classification=TEXT,
        admit_term=TEXT,
        credit_hrs=HOURS,
        program_key=TEXT,
        levl=TEXT,
        campus=TEXT,
        admit_code=TEXT,
    ),
    "contacts": struct_of(
        contact_id=LONG, banner_id=TEXT, first_generation_student=TEXT, notes=TEXT
    ),
    "code_lists": struct_of(
        list_name=TEXT,
        code=TEXT,
        descr=TEXT,
        start_date=TIMESTAMP_NTZ,
        ftyp_code=TEXT,
        fed_fund_id=TEXT,
        active_ind=TEXT,
        valid_status=TEXT,
    ),
    "aid_awards": struct_of(
        pidm=LONG,
        aidy_code=TEXT,
        period_code=TEXT,
        fund_code=TEXT,
        offer_amt=MONEY,
        orig_offer_amt=MONEY,
        orig_offer_date=TIMESTAMP_NTZ,
    ),
    "aid_applications": struct_of(
        pidm=LONG,
        record_type=TEXT,
        aidy_code=TEXT,
        seq_no=INT,
        infc_code=TEXT,
        curr_rec_ind=TEXT,
        fisap_inc=MONEY,
    ),
    "school_records": struct_of(
        pidm=LONG,
        gpa=TEXT,
        sbgi_code=TEXT,
        graduation_date=TIMESTAMP_NTZ,
        activity_date=TIMESTAMP_NTZ,
    ),
    "student_codes": struct_of(
        pidm=LONG,
        record_type=TEXT,
        term_code=TEXT,
        code=TEXT,
        activity_date=TIMESTAMP_NTZ,
    ),
    "enrolment_status": struct_of(
        pidm=LONG,
        term_code=TEXT,
        test_kind=TEXT,
        effective_date=TIMESTAMP_NTZ,
        enrolled=TEXT,
        recorded_at=TIMESTAMP_NTZ,
    ),
    "degree_records": struct_of(pidm=LONG, grad_date=TIMESTAMP_NTZ, degs_code=TEXT),
    "term_gpa": struct_of(
        pidm=LONG,
        levl_code=TEXT,
        gpa_type_ind=TEXT,
        term_code=TEXT,
        hours_earned=HOURS,
        gpa_hours=HOURS,
        quality_points=POINTS,
    ),
    "registrations": struct_of(
        pidm=LONG,
        term_code=TEXT,
        crn=TEXT,
        levl_code=TEXT,
        rsts_code=TEXT,
        ptrm_code=TEXT,
        credit_hr=HOURS,
        activity_date=TIMESTAMP_NTZ,
    ),
}


@dataclass(frozen=True)
class KeyConstraint:
    """A unique key that optionally allows exact duplicate rows. `columns` and `also_filled` must be non-null."""

    columns: tuple[str, ...]
    also_filled: tuple[str, ...] = ()
    copies_allowed: bool = False


# The other extracts are logs and fact tables with no primary key.
KEYS = {
    "persons": KeyConstraint(("pidm",), also_filled=("id",)),
    "census": KeyConstraint(("id", "census_year"), copies_allowed=True),
    "contacts": KeyConstraint(("contact_id",)),
    "code_lists": KeyConstraint(("list_name", "code")),
}
