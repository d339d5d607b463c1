-- The list "amounts" as one column per month of the plan year.
amounts[1] AS rev_2018_01, amounts[2] AS rev_2018_02, amounts[3] AS rev_2018_03, amounts[4] AS rev_2018_04,
amounts[5] AS rev_2018_05, amounts[6] AS rev_2018_06, amounts[7] AS rev_2018_07, amounts[8] AS rev_2018_08,
amounts[9] AS rev_2018_09, amounts[10] AS rev_2018_10, amounts[11] AS rev_2018_11, amounts[12] AS rev_2018_12
