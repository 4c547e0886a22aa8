"""File formats produced and read on executors: QR label images and spreadsheet workbooks."""
