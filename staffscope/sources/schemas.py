"""Declared schemas of the twelve raw extracts and their natural keys."""

from __future__ import annotations

from pyspark.sql.types import StructType

# Spark DDL of each raw extract, in file column order.
SCHEMAS_DDL = {
    "descriptor": "DescriptorId bigint, Namespace string, CodeValue string, "
                  "ShortDescription string, Description string",
    "edorg": "EducationOrganizationId bigint, NameOfInstitution string, OrganizationKind string, "
             "LocalEducationAgencyId bigint, SchoolCategoryDescriptorIds array<bigint>, "
             "LastModifiedDate timestamp_ntz",
    "edorg_address": "EducationOrganizationId bigint, AddressTypeDescriptorId bigint, "
                     "Latitude string, Longitude string",
    "staff": "StaffUSI bigint, StaffUniqueId string, FirstName string, MiddleName string, "
             "LastSurname string, BirthDate date, YearsOfPriorTeachingExperience decimal(5,2), "
             "LastModifiedDate timestamp_ntz",
    "staff_race": "StaffUSI bigint, RaceDescriptorId bigint",
    "staff_assignment": "StaffUSI bigint, EducationOrganizationId bigint, "
                        "StaffClassificationDescriptorId bigint, BeginDate date, EndDate date, "
                        "PositionTitle string, LastModifiedDate timestamp_ntz",
    "staff_subject": "StaffUSI bigint, SchoolId bigint, AcademicSubjectDescriptorId bigint",
    "staff_credential": "StaffUSI bigint, CredentialIdentifier string, "
                        "TeachingCredentialDescriptorId bigint, IssuanceDate date, ExpirationDate date",
    "student": "StudentUSI bigint, StudentUniqueId string, FirstName string, LastSurname string, "
               "BirthDate date, LastModifiedDate timestamp_ntz",
    "enrollment": "StudentUSI bigint, SchoolId bigint, EntryDate date, ExitWithdrawDate date, "
                  "EntryGradeLevelDescriptorId bigint, LastModifiedDate timestamp_ntz",
    "student_race": "StudentUSI bigint, EducationOrganizationId bigint, RaceDescriptorId bigint",
    "open_position": "EducationOrganizationId bigint, RequisitionNumber string, "
                     "StaffClassificationDescriptorId bigint, PositionTitle string, DatePosted date, "
                     "DatePostingRemoved date, PostingResultDescriptorId bigint, "
                     "AcademicSubjectDescriptorIds array<bigint>, LastModifiedDate timestamp_ntz",
}

TABLES = list(SCHEMAS_DDL)

# Natural keys of the three versioned fact extracts.
NATURAL_KEYS = {
    "staff_assignment": ["StaffUSI", "EducationOrganizationId", "StaffClassificationDescriptorId", "BeginDate"],
    "enrollment": ["StudentUSI", "SchoolId", "EntryDate"],
    "open_position": ["EducationOrganizationId", "RequisitionNumber"],
}

FACT_TABLES = list(NATURAL_KEYS)

# Extracts whose rows are guaranteed unique (no exact copies), so reading their
# distinct rows needs no de-duplication shuffle.
UNIQUE_ROW_TABLES = ["descriptor", "edorg", "edorg_address", "staff", "staff_credential", "student"]


def schema_of(table: str) -> StructType:
    return StructType.fromDDL(SCHEMAS_DDL[table])
