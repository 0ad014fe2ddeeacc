"""Column names and constants for the billing data. A device is keyed by contract ID and sequence number."""

from datetime import date

DEVICE_KEY = ("co_id", "cd_seqno")
CHANGE_TIME = "upd_timestamp"

# Device columns provided by the billing system, in schema order.
SOURCE_COLUMNS = (
    "co_id",
    "cd_seqno",
    "cd_activ_date",
    "cd_deactiv_date",
    "port_id",
    "cd_sm_num",
    "cd_status",
    "upd_timestamp",
    "cd_userlastmod",
)

# The device mirror's change flags.
MIRROR_FLAGS = ("upd_cd_status", "upd_cd_deactiv_date", "action_flg")

RUN_ID_COLUMN = "file_id"
SIM_SERIAL_DIGITS = 19

# Sandbox runs use a fixed date and run IDs (02:00 and 03:00 that day, 02:00 the next) so results are comparable.
BUSINESS_DAY = date(2022, 3, 4)
FIRST_RUN = "220630720004711"
SECOND_RUN = "220631080004712"
THIRD_RUN = "220640720004713"
