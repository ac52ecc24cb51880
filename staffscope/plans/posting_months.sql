-- Current postings per academic month vacant.
SELECT EducationOrganizationId, RequisitionNumber, MonthNumber, Session, SchoolYearStart, IsOpen FROM pm
