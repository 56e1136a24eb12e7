"""Writers: encoding rows into workbooks, staged commits, and sheet updates of existing workbooks."""
