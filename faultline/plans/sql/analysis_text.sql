SELECT batch_id, "Number", concat_ws(' ', replace(message, '.', ' '), replace(stack_trace_01, '.', ' '), replace(stack_trace_02, '.', ' ')) AS analysis_text FROM failure_summaries
